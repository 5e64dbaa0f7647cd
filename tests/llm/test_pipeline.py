"""The whole pipeline on a small made-up corpus."""

from __future__ import annotations

import os
import sys
import tracemalloc

import pyarrow as pa
from llm_tables import documents

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import keep_good_texts, run
from grist.llm.byte_bpe import ByteBpe, read_ranks
from grist.llm.ngram_join import _sift_rows
from grist.llm.scratch import BATCH_BYTES, BATCH_SIZE, written


def test_every_decision_takes_effect(spark, tmp_path, words):
    item, base = " ".join(words(20)), words(200)
    texts = {i: " ".join(words(120)) for i in range(10, 40)}
    texts |= {1: " ".join(base), 2: " ".join(base[:-3]), 3: "too short", 4: None, 5: " ".join(words(80) + [item] + words(80)),
              6: " ".join(words(90) + ["jane.roe@example.com"])}
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert set(rows) == set(texts) - {2, 3, 4}
    assert rows[5].text == texts[5].replace(item, "") and rows[6].text == texts[6].replace("jane.roe@example.com", "<email>")
    assert all(rows[i].text == texts[i] and rows[i].n_chars == len(texts[i]) for i in range(10, 40))
    codec = ByteBpe(read_ranks())
    assert all(r.token_ids == codec.encode(r.text) for r in rows.values())


def test_extra_columns_repeated_rows_and_empty_table(spark, tmp_path, words):
    texts = {i: " ".join(words(120)) for i in range(30)}
    rows = documents(spark, texts)
    extra = ("kept", "core", "places", "_id", "base_failed", "row", "group_0")
    for name in extra:
        rows = rows.selectExpr(f"concat('{name} ', doc_id) `{name}`", "*")
    items = spark.createDataFrame([(0, " ".join(texts[3].split()[20:40]))], "item_id long, text string")
    for folder, table in (("some", rows.union(rows.where("doc_id < 5"))), ("none", rows.limit(0))):
        table.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        items.write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    out = run(spark, f"{tmp_path}/some")
    assert out.columns == [*rows.columns, "token_ids"]
    found = out.collect()
    # repeated rows have one doc_id and can't be told apart: all of them stay
    assert sorted(r.doc_id for r in found) == sorted([*range(30), *range(5)])
    assert all(r[name] == f"{name} {r.doc_id}" for r in found for name in extra)
    assert run(spark, f"{tmp_path}/none").count() == 0


def batch_sizes(table):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    return table.mapInArrow(sizes, "size long")


def test_intermediate_tables_hand_python_small_batches_and_keep_the_settings(spark, words):
    docs = documents(spark, {i: " ".join(words(50)) for i in range(30)}).selectExpr("repeat(text, 3000) text").coalesce(1)
    spark.conf.unset(BATCH_SIZE)
    before = spark.conf.get(BATCH_SIZE)
    assert written(batch_sizes(docs), "sizes").agg({"size": "max"}).first()[0] < 1.5 * BATCH_BYTES
    assert spark.conf.get(BATCH_SIZE) == before


def test_finding_repeated_ngrams_needs_little_memory(words):
    text = " ".join(words(400))
    batch = pa.record_batch({"doc_id": range(8000), "text": [text[i % 1000:] for i in range(8000)]})
    sum(part.num_rows for part in _sift_rows(5, 75, 8)([batch.slice(0, 100)]))
    tracemalloc.start()
    sum(part.num_rows for part in _sift_rows(5, 75, 8)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 << 20


def test_long_texts_reach_python_in_small_batches(spark, words):
    docs = documents(spark, {i: " ".join(words(50)) for i in range(30)}).selectExpr("doc_id", "repeat(text, 3000) text", "lang", "source").coalesce(1)
    keep_good_texts(spark, docs, "")
    assert batch_sizes(docs).agg({"size": "max"}).first()[0] < 1.5 * BATCH_BYTES
