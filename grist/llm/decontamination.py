"""Benchmark items that occur in texts, exactly or with a few words changed.

An item of m words may differ by k words inserted, removed or replaced. Cut into k + 1 pieces, at least one piece must
then occur unchanged. Texts are scanned for the opening words of all pieces at once; at each hit the place where the
item would lie is compared in full, by a bit-parallel edit distance over words. Items too short for a changed word have
one piece, and must occur unchanged. Words are runs of letters and digits, so case, punctuation and line breaks don't
matter; in scripts without spaces, such as Chinese and Thai, each character counts as a word.

Items are a stated set that is held against every text. They are taken in blocks of a fixed number, and every task
gets one block at a time, which is removed from the workers before the next one, so their number has no limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.scratch import own_names, written
from grist.llm.textblocks import script_word_bounds, text_blocks, window_hashes, word_hashes
from grist.sources.tables import table_path

#: share of an item's words that may differ
TOLERANCE = 0.15
#: words that open a piece; a piece with fewer is its own opening
OPENING = 4
#: items of fewer words are common phrases: they are reported, but not cut out of texts
LEAST_CUT = 4
ITEMS_PER_BLOCK = 20_000

FOUND = "doc_id long, item_id long, start long, end long, distance int"


def closest_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """(distance, end) of the place in ``text`` closest to ``pattern`` in words changed; the first of equal ones.

    One step per word of the text: bit i of ``up`` and ``down`` says how the distance of the first i + 1 words of the
    pattern differs from that of the first i.
    """
    where: dict[int, int] = {}
    for i, word in enumerate(pattern):
        where[word] = where.get(word, 0) | 1 << i
    all_, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = all_, 0, len(pattern)
    best = (score, 0)
    for end, word in enumerate(text, 1):
        equal = where.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up) & all_, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & all_, fall << 1 & all_
        up, down = fall | ~(diagonal | rise) & all_, rise & diagonal
        best = min(best, (score, end))
    return best


class Items:
    """A block of items, their allowed distances and the openings of their pieces."""

    def __init__(self, ids: list[int], texts: list[str], tolerance: float, least: int = 1):
        self.ids, self.words, self.allowed, self.sizes, openings = [], [], [], set(), []
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        at = 0
        for _, data, offsets in text_blocks(batch):
            starts, ends = script_word_bounds(data, offsets)
            hashes, cuts = word_hashes(data, starts, ends, lower=True), np.searchsorted(starts, offsets)
            for a, b in zip(cuts[:-1], cuts[1:]):
                m = int(b - a)
                if m >= least:
                    k = min(int(tolerance * m), m - 1)
                    size = min(m // (k + 1), OPENING)
                    edges = [i * m // (k + 1) for i in range(k + 1)]
                    openings += [(int(window_hashes(hashes[a + e:a + e + size], size)[0]), len(self.ids), e) for e in edges]
                    self.sizes.add(size)
                    self.ids.append(ids[at])
                    self.words.append(hashes[a:b].tolist())
                    self.allowed.append(k)
                at += 1
        openings.sort()
        self.keys = np.array([o[0] for o in openings], np.uint64)
        self.item = [o[1] for o in openings]
        self.offset = [o[2] for o in openings]

    def matches(self, words: np.ndarray, hits: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item number, first word, end, distance) in the text with these words, the places of one item disjoint."""
        tried: dict[int, int] = {}
        for at, key in zip(hits.tolist(), keys.tolist()):
            for i in range(*np.searchsorted(self.keys, np.array([key, key], np.uint64) + np.array([0, 1], np.uint64))):
                item, k = self.item[i], self.allowed[self.item[i]]
                pattern, begin = self.words[item], at - self.offset[i]
                if begin < tried.get(item, -k):
                    continue
                low = max(0, begin - k)
                near = words[low:begin + len(pattern) + k].tolist()
                distance, end = closest_end(pattern, near)
                if distance <= k:
                    back = closest_end(pattern[::-1], near[:end][::-1])[1]
                    yield item, low + end - back, low + end, distance
                    tried[item] = low + end - k


def _scan(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, offsets in text_blocks(batch):
                starts, ends = script_word_bounds(data, offsets)
                words = word_hashes(data, starts, ends, lower=True)
                cuts = np.searchsorted(starts, offsets)
                found = []
                for size in sorted(items.sizes):
                    openings = window_hashes(words, size)
                    near = np.searchsorted(items.keys, openings)
                    hits = np.flatnonzero(items.keys[np.minimum(near, len(items.keys) - 1)] == openings)
                    text = np.searchsorted(cuts, hits, "right") - 1
                    whole = hits + size <= cuts[text + 1]
                    found.append((text[whole], hits[whole], openings[hits[whole]]))
                text, hits, keys = map(np.concatenate, zip(*found))
                # stable, so that the hits of one item stay in order
                order = np.argsort(text, kind="stable")
                text, hits, keys = text[order], hits[order], keys[order]
                for t in np.unique(text):
                    a, b = cuts[t], cuts[t + 1]
                    own = slice(*np.searchsorted(text, [t, t + 1]))
                    chars = None
                    for item, begin, end, distance in items.matches(words[a:b], hits[own] - a, keys[own]):
                        if chars is None:
                            chars = np.r_[0, np.cumsum(data[offsets[t]:offsets[t + 1]] & 0xC0 != 0x80)]
                        span = chars[starts[a + begin] - offsets[t]], chars[ends[a + end - 1] - offsets[t]]
                        rows.append((batch.column(0)[first + int(t)].as_py(), items.ids[item], *map(int, span), distance))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "start", "end", "distance"])

    return run


def find_items(documents: DataFrame, items: DataFrame, tolerance: float = TOLERANCE, block: int = ITEMS_PER_BLOCK, least_words: int = 1) -> DataFrame:
    """Where texts hold benchmark items.

    ``documents`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Returns (doc_id, item_id,
    start, end, distance), one row per place: its code points, end exclusive, and the number of words that differ, at
    most ``tolerance`` of the item's. Items of fewer than ``least_words`` are left out. Texts without an item have no row, and neither
    NULL nor empty texts nor items without a word match. Repeated rows, of texts or items, give repeated results.
    """
    spark = documents.sparkSession
    numbered = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = -(-numbered.count() // block)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], FOUND)
    for i in range(blocks):
        part = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        held = Items([r[0] for r in part], [r[1] for r in part], tolerance, least_words)
        if held.ids:
            shared = spark.sparkContext.broadcast(held)
            places = written(texts.mapInArrow(lambda batches, shared=shared: _scan(shared.value)(batches), FOUND), "item-hits")
            shared.destroy()
            found = found.union(places)
    return found


def without_items(documents: DataFrame, items: DataFrame, least_words: int = LEAST_CUT, **options) -> DataFrame:
    """``documents`` with every found item of ``least_words`` or more cut out of ``text`` and ``n_chars``, if there, counted anew.

    A text that holds nothing else stays, empty. Rows of one doc_id lose the places found in any of them.
    """
    # written first, so that Spark knows how small the places are and need not shuffle the texts
    places = written(find_items(documents, items, least_words=least_words, **options).groupBy("doc_id")
                     .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("places")), "item-places")
    text = F.expr("""aggregate(places, struct('' as kept, 0L as at),
                     (s, p) -> struct(if(p.start > s.at, concat(s.kept, substring(text, cast(s.at + 1 as int), cast(p.start - s.at as int))), s.kept) as kept,
                                      greatest(s.at, p.end) as at),
                     s -> concat(s.kept, substring(text, cast(s.at + 1 as int))))""")
    out = documents.toDF(*own_names(documents, ("doc_id", "text", "n_chars"))).join(places, "doc_id", "left")
    out = out.withColumn("text", F.when(F.col("places").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in documents.columns:
        count = F.when(F.col("places").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", count.cast(documents.schema["n_chars"].dataType))
    return out.select(*own_names(documents, ("doc_id", "text", "n_chars"))).toDF(*documents.columns)


def find_items_from(spark: SparkSession, tables: str) -> DataFrame:
    """Places in all documents that hold a benchmark item."""
    return find_items(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))
