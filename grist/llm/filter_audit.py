"""How five text filters interact: what each removes, repeats and costs, in every order they could run in.

A document fails some of the filters, so it survives those subsets of them that hold none of these. Which of the 32
subsets it survives is one word of 32 bits, a truth table. Adding such words up position by position gives the
survivors of every subset, and every figure of every order is a difference of survivor counts. The words are added
with carry-save adders: three words become a sum and a carry, for all 32 positions at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.scratch import written
from grist.llm.textblocks import mix, text_blocks, word_bounds, word_hashes
from grist.sources.tables import table_path

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPER_PERCENT = 5
MARKS = b"#$%&*|"

#: by the filters that a text fails, the word of the subsets that it survives
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)], np.uint32)

_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_MARK = np.isin(np.arange(256), list(MARKS))
_STARTS_CHAR = np.arange(256) & 0xC0 != 0x80
_LABELS = ("everything", "good", "toxic")


def own_failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text of a block, the bits of the filters A to D that it fails."""
    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][offsets])

    count = len(offsets) - 1
    starts, ends = word_bounds(data, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_of = np.repeat(np.arange(count), n_words)
    keys = mix(word_hashes(data, starts, ends, lower=False) + text_of.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    distinct = n_words - np.bincount(text_of[again], minlength=count)
    return ((n_words < MIN_WORDS) * 1 | (100 * distinct < MIN_DISTINCT_PERCENT * n_words) * 2
            | (100 * per_text(_UPPER[data]) > MAX_UPPER_PERCENT * per_text(_STARTS_CHAR[data])) * 4 | (per_text(_MARK[data]) > 0) * 8)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fails, digests = [np.zeros(0, np.int64)], []
        for _, data, offsets in text_blocks(batch):
            fails.append(own_failures(data, offsets))
            view = memoryview(data)
            digests += [hashlib.blake2b(view[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(np.concatenate(fails).astype(np.int32)),
                                          pa.array(digests, pa.binary())], names=["doc_id", "part", "fails", "digest"])


def filter_failures(documents: DataFrame) -> DataFrame:
    """(doc_id, part, fails) per row of ``documents``: its source, and the filters it fails as bits, A first.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the characters are A to Z. D: holds
    one of ``#$%&*|``. E: equal to the text of a smaller doc_id. NULL texts count as empty, NULL sources as an empty
    string; a row without a doc_id never fails E.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                             F.col("text").cast("string").alias("text"))
    judged = written(texts.mapInArrow(_judged, "doc_id long, part string, fails int, digest binary"), "filter-failures")
    # the first of equal texts is looked up by its own doc_id, so that no task gets a large group of copies
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", F.when(copy, F.col("fails").bitwiseOR(16)).otherwise(F.col("fails")).alias("fails"))


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first."""
    counts, weight = np.zeros(32, np.int64), 0
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64) << weight
        words, weight = np.concatenate(carries), weight + 1
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset per part of a batch, of all its texts, the good ones and the toxic ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = pc.dictionary_encode(batch.column("part"))
        codes = parts.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        words = SURVIVED[batch.column("fails").to_numpy()[order]]
        chosen = [np.ones(len(order), bool), *(batch.column(name).to_numpy(zero_copy_only=False)[order] for name in _LABELS[1:])]
        cuts = np.searchsorted(codes[order], np.arange(len(parts.dictionary) + 1))
        counts = [pa.array([positional_popcounts(words[a:b][flags[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])], pa.list_(pa.int64()))
                  for flags in chosen]
        yield pa.RecordBatch.from_arrays([parts.dictionary, *counts], names=["part", *_LABELS])


def subset_survivors(flags: DataFrame) -> DataFrame:
    """(part, everything, good, toxic): arrays of how many rows survive each subset of the filters.

    ``flags`` holds part, fails (bits) and the BOOLEAN columns good and toxic. Element ``s`` counts the rows that fail
    no filter of the subset with bits ``s``.
    """
    counts = flags.select("part", "fails", "good", "toxic").mapInArrow(
        _survivors, "part string, everything array<long>, good array<long>, toxic array<long>")
    return counts.groupBy("part").agg(*(F.array(*(F.sum(F.col(name)[s]) for s in range(SUBSETS))).alias(name) for name in _LABELS))


def _shapley(bit: Column) -> Column:
    """What a filter removes, summed over all orders: each subset before it counts once for each order of both sides."""
    n = len(FILTERS)
    orders = F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)))
    alive = F.col("everything")

    def add(total: Column, s: Column) -> Column:
        gone = F.get(alive, s) - F.get(alive, s.bitwiseOR(bit))
        return total + F.when(s.bitwiseAND(bit) == 0, F.get(orders, F.bit_count(s)) * gone).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), F.lit(0).cast("long"), add)


def order_report(survivors: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, from ``subset_survivors``: 600 rows per part."""
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    bit_of = "shiftleft(1, ascii(x) - 65)"
    steps = (survivors.withColumn("shapleys", F.array(*(_shapley(F.lit(1 << i)) for i in range(len(FILTERS)))))
             .withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("bit", F.expr(bit_of.replace("x", "filter")))
             .withColumn("before", F.expr(f"aggregate(slice(split(filter_order, ''), 1, step - 1), 0, (m, x) -> m | {bit_of})"))
             .withColumn("after", F.col("before").bitwiseOR(F.col("bit"))))

    def alive(subset: Column | str, of: str = "everything") -> Column:
        return F.get(of, F.col(subset) if isinstance(subset, str) else subset)

    removed = alive("before") - alive("after")
    everyone, others = F.lit(SUBSETS - 1), F.lit(SUBSETS - 1).bitwiseXOR(F.col("bit"))
    return steps.select(
        "part", "filter_order", "step", alive("after").alias("kept"), removed.alias("removed"),
        (alive(F.lit(0)) - alive("bit") - removed).alias("redundant"), (alive(others) - alive(everyone)).alias("unique_fails"),
        (alive("before", "good") - alive("after", "good")).alias("good_lost"),
        (alive("before", "toxic") - alive("after", "toxic")).alias("toxic_lost"),
        F.get("shapleys", F.ascii("filter") - 65).alias("shapley"), "filter")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The filters of ``filter_failures``, applied to ``documents`` in all 120 orders.

    Returns 600 rows for each source: filter_order, step and filter, with kept (left after the step), removed (by it),
    redundant (fail the filter, but are gone already), unique_fails (fail this filter only), good_lost and toxic_lost
    (removed texts that ``labels`` (doc_id, quality, toxic) marks with 1), and shapley (removed, summed over all orders).
    Texts without a label are neither good nor toxic; of several labels of one doc_id, any 1 counts. Repeated rows
    count as often as they occur, and an empty table gives an empty report.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = filter_failures(documents).join(marks, "doc_id", "left").select(
        "part", "fails", *(F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")))
    return order_report(subset_survivors(flags))


def audit_filters_from(spark: SparkSession, tables: str) -> DataFrame:
    """Interaction of the five filters over all documents, by source."""
    return audit_filters(*(spark.read.parquet(table_path(tables, name)) for name in ("documents", "labels")))
