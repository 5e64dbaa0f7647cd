"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from llm_tables import DOCUMENTS, documents

from grist.llm import phrases
from grist.llm.phrases import collocations


def plain_collocations(rows, longest, min_count, held_percent, top):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    held = Counter()
    for p, a in frequent.items():
        for k in range(2, len(p) - 1):
            for i in range(1, len(p) - k + 1):
                short = (p[0], *p[i:i + k])
                held[short] = max(held[short], a)
    out = {}
    for p, a in frequent.items():
        if 100 * held[p] < held_percent * a or not held[p]:
            score, _, left, right = min((10 ** 6 * a * a // (f[p[:k + 1]] * f[p[0], *p[k + 1:]]), k, f[p[:k + 1]], f[p[0], *p[k + 1:]])
                                        for k in range(1, len(p) - 1))
            out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for lang, rows in out.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


def made_up_rows(words):
    rng = random.Random(8)
    vocabulary = [*words(12), "Été", "x\x0by", "a-b", "\x00", "日本", "#1", "'s"]
    rows = []
    for i in range(500):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "\x0c"]) for _ in range(rng.randint(0, 40)))
        rows.append((i, rng.choice([text, text, text.upper(), "new york city " + text]), rng.choice(["en", "en", "de", None]), "web", 0))
    return [*rows, (900, None, "en", None, None), (901, "", "fr", "web", 0), (902, " . , ", "fr", "web", 5), rows[0]]


def test_equals_plain_counts(spark, words):
    rows = made_up_rows(words)
    table = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("a", "b", "id", "block", "rank"):
        table = table.selectExpr("*", f"'x' {name}")
    for longest, top in ((3, 2000), (4, 25)):
        got = [tuple(r) for r in collocations(table.repartition(6), longest=longest, top=top).collect()]
        want = plain_collocations(rows, longest, 10, 50, top)
        assert len(got) == len(want) > 20 and set(got) == want


def test_blocks_do_not_change_counts(spark, words, monkeypatch):
    rows = made_up_rows(words)[:120]
    table = spark.createDataFrame(rows, DOCUMENTS).coalesce(1)
    monkeypatch.setattr(phrases, "BLOCK", 300)
    # the task's own module would not see the patch, so the blocks are made here
    import pyarrow as pa
    monkeypatch.setattr(phrases.TaskContext, "get", classmethod(lambda cls: type("Task", (), {"partitionId": lambda self: 0})()))
    batch = pa.RecordBatch.from_pylist([{"text": r.text, "lang": r.lang or "und"} for r in table.collect()])
    blocks = list(phrases._word_places(iter([batch])))
    assert len(blocks) > 10
    total = Counter()
    for block in blocks:
        for r in block.to_pylist():
            if r["words"] is None:
                total[r["lang"], r["word"]] += r["n"]
    want = Counter((lang or "und", w) for _, text, lang, *_ in rows for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or "")
                   for w in re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece)))
    assert total == want


def test_blocks_without_frequent_words(spark, words):
    rows = [(i, "so it goes", "en", "web", 0) for i in range(12)]
    rare = documents(spark, {100 + i: f"{w} once" for i, w in enumerate(words(4))}).coalesce(1)
    got = collocations(spark.createDataFrame(rows, DOCUMENTS).coalesce(1).union(rare)).collect()
    assert [(r.phrase, r.a, r.n, r.score) for r in got] == [("so it goes", 12, 44, 1_000_000)]


def test_empty_table(spark):
    assert collocations(documents(spark, [])).count() == 0
