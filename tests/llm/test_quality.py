"""Text figures against a direct count, and outliers among made-up clean and junk texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from llm_tables import documents
from pyspark.sql import functions as F

from grist.llm.quality import core_estimates, kept_documents, quality_verdicts, with_figures


def direct(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {k + i for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for i in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_figures_equal_a_direct_count(spark):
    rng = random.Random(2)
    texts = [None, "", "\n\n", " ", "a", "a\na\na \n\na", "x y z x y z", "x y z\nx y z", "é ü|<\r\n", "\n", "日本 \x0b# 日本 # 日本 #", "a a a a a"]
    texts += ["".join(rng.choice(["a", "b ", "é ", "\n", " ", "# ", "a b c\n"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = quality_verdicts(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = direct(texts[r.doc_id] or "")
        assert tuple(r[1:6]) == n, (texts[r.doc_id], n)
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)


def test_junk_goes_and_clean_texts_stay(spark, words):
    rng = random.Random(4)
    texts = {}
    for i in range(300):
        w = words(rng.randint(60, 300))
        if i % 4 == 0:
            w = [x + rng.choice(["###", "$$$", "%%%"]) for x in w]
        texts[i] = " ".join(w).capitalize() + "."
    df = documents(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, 'en') lang", "source", "1 as kept", "2 as n_words")
    assert {r.doc_id for r in quality_verdicts(df).collect() if r["kept"]} == {i for i in texts if i % 4}
    kept = kept_documents(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: t for i, t in texts.items() if i % 4}
    assert quality_verdicts(documents(spark, [])).count() == kept_documents(documents(spark, [])).count() == 0


def made_up(words, rng, junk):
    """A made-up text of clean words, or of words with symbols attached."""
    w = words(rng.randint(60, 300))
    return " ".join([x + rng.choice(["###", "$$$", "%%%"]) for x in w] if junk else w).capitalize() + "."


@pytest.mark.parametrize("share", [30, 45])
def test_junk_of_nearly_half_a_source_goes(spark, words, share):
    rng = random.Random(5)
    texts = {i: made_up(words, rng, i % 100 < share) for i in range(400)}
    assert {r.doc_id for r in kept_documents(documents(spark, texts)).collect()} == {i for i in texts if i % 100 >= share}


def test_small_sources_and_languages_are_judged(spark, words):
    rng = random.Random(6)
    texts = {i: made_up(words, rng, i % 5 == 0) for i in range(200)}
    df = documents(spark, texts).withColumns({"source": F.expr("concat('s', doc_id % 40)"), "lang": F.expr("if(doc_id < 190, 'en', concat('l', doc_id))")})
    assert {r.doc_id for r in quality_verdicts(df).collect() if r["kept"]} == {i for i in texts if i % 5}


def test_a_group_is_estimated_alike_whatever_groups_there_are(spark, words):
    rng = random.Random(10)
    one = [(made_up(words, rng, i % 5 < 2), "en", "a") for i in range(200)]
    others = [(made_up(words, rng, False), "xx", f"s{i % 10}") for i in range(300)]

    def of_first(rows):
        figures = with_figures(spark.createDataFrame(rows, "text string, lang string, source string").repartition(1), ["lang", "source"])
        return {r.group: r.centre for r in core_estimates(figures).collect()}['{"lang":"en","source":"a"}']

    assert of_first(one) == pytest.approx(of_first(one + others))
