"""Repeated strings against every string of the corpus counted."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from llm_tables import documents

from grist.llm.repeats import remove_repeats


def brute_force(texts, length):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(b[k:k + length] for b in raw.values() for k in range(len(b) - length + 1))
    out = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if times[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone) if not g)
        out[i] = (len(b), sum(gone), sum(g and not p for g, p in zip(gone, b"\0" + gone)), hashlib.sha256(kept).hexdigest(), kept)
    return out


@pytest.mark.parametrize("length", [60, 400])
def test_equals_brute_force(spark, words, length):
    rng = random.Random(length)
    passages = [" ".join(words(rng.randint(5, 200))) for _ in range(12)] + ["ab " * 300, "é" * 500, "x" * (length - 1)]
    texts = {}
    for i in range(90):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(words(rng.randint(1, 60))) for _ in range(rng.randint(0, 6))]
        text = "|".join(parts)
        at = rng.randrange(len(text) + 1)
        texts[i] = rng.choice([text, text[:at] + "!" + text[at:], text[at:]])
    texts |= {100: None, 101: "", 102: texts[3], 103: "z" * length, 104: "y" * (length + 1)}
    rows = remove_repeats(documents(spark, texts), length).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: tuple(r[1:]) for r in rows} == brute_force(texts, length)


def test_repeated_rows_and_empty_table(spark, words):
    df = documents(spark, {1: " ".join(words(200)), 2: "short"}).withColumnRenamed("lang", "row").withColumnRenamed("source", "places")
    assert sorted((r.doc_id, r.n_bytes - r.n_removed) for r in remove_repeats(df.union(df)).collect()) == [(1, 0), (1, 0), (2, 5), (2, 5)]
    assert remove_repeats(documents(spark, [])).count() == 0
