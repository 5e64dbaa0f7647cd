"""Removal of long byte strings that occur more than once anywhere in a corpus.

A string of LENGTH bytes that also starts somewhere else is removed wherever it stands. To find these strings, the
suffixes that start at each byte are radix-sorted, most significant digit first, and only LENGTH bytes deep; a suffix
that is alone with its digits so far drops out, so nearly all do early and no pass holds them all.

1. *First digit*. Each suffix is filed under the least of all short grams in its first LENGTH bytes. Neighbours share
   that gram, so one entry stands for a run of a hundred or more suffixes. Runs whose gram occurs once drop out. A run
   that recurs as a whole is repeated as a whole.
2. *Second digit*. Of the other runs, and of one copy of each recurring one, the bytes are sent to a place chosen by the
   stretch that all suffixes of a block have in common.
3. *Full depth*. There the remaining suffixes are sorted by all LENGTH bytes; equal ones are repeated strings.

Digits are compared by 64-bit hashes. In each pass a task sends an entry that it holds several times only once, so a
string that a third of all texts share costs one entry per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.scratch import shuffle_partitions, written
from grist.llm.textblocks import mix, prefix_sums, range_hashes, text_blocks
from grist.sources.tables import table_path

LENGTH = 400
GRAM_SHARE = 8
BLOCK_SHARE = 3
GRAM_REPEATS, RUN_REPEATS, STANDS_FOR_COPIES = 1, 2, 4

_ENTRIES = "fragment int, digits binary, rows binary, starts binary, ends binary, many binary, row long, start long, end long, bits int"
_FLAGS = "row long, start long, end long, bits int"
_SEGMENTS = "fragment int, row long, start long, bytes binary"
_PLACES = "row long, start long, end long"


def suffix_runs(sums: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram, first, last): runs of neighbouring suffixes with the same least gram, within one text each."""
    gram = max(1, length // GRAM_SHARE)
    n = len(sums) - 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - gram + 1)
    # the upper half orders the grams, the lower half makes the first of equal ones the least
    key = (range_hashes(sums, at, at + gram) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, width = length - gram + 1, 1
    while width < span:
        step = min(width, span - width)
        key = np.minimum(key[:-step], key[step:])
        width += step
    least = (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(n - length + 1)
    inside = starts + length <= np.repeat(offsets[1:], np.diff(offsets))[:len(starts)]
    fresh = inside & np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]]
    ending = inside & np.r_[fresh[1:] | ~inside[1:], True]
    first = np.flatnonzero(fresh)
    return least[first], first, np.flatnonzero(ending)


def _joined(parts: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _first_digits(length: int, fragments: int):
    gram_size = max(1, length // GRAM_SHARE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for first, data, offsets in text_blocks(batch):
                sums = prefix_sums(data)
                gram, a, b = suffix_runs(sums, offsets, length)
                text = np.searchsorted(offsets, a, "right") - 1
                whole = mix(range_hashes(sums, a, b + length) + (gram - a).astype(np.uint64))
                found.append((range_hashes(sums, gram, gram + gram_size), whole, ids[first + text], a - offsets[text], b + length - offsets[text]))
            grams, wholes, rows, starts, ends = (_joined([f[i] for f in found], k) for i, k in enumerate((np.uint64, np.uint64, *[np.int64] * 3)))
            out, flags = [], []
            for kind, digits, bit in ((0, grams, GRAM_REPEATS), (1, wholes, RUN_REPEATS)):
                order = np.argsort(digits, kind="stable")
                heads = np.flatnonzero(np.r_[True, np.diff(digits[order]) != 0]) if len(order) else order
                times = np.diff(np.r_[heads, len(order)])
                later = np.ones(len(order), bool)
                later[heads] = False
                flags.append((order[later], bit))
                sent = order[heads]
                part = (digits[sent] % np.uint64(fragments)).astype(np.int64)
                by_part = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[by_part], np.arange(fragments + 1))
                for f, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if x < y:
                        pick = sent[by_part[x:y]]
                        out.append((kind * fragments + f, digits[pick].tobytes(), rows[pick].tobytes(), starts[pick].tobytes(), ends[pick].tobytes(),
                                    (times[by_part[x:y]] > 1).tobytes()))
            own = _joined([i for i, _ in flags], np.int64)
            bits = _joined([np.full(len(i), bit) for i, bit in flags], np.int64)
            k, m = len(out), len(own)
            columns = list(zip(*out)) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([
                pa.array([*columns[0], *(np.arange(m) % fragments).tolist()], pa.int32()), *(pa.array([*c, *[None] * m], pa.binary()) for c in columns[1:]),
                *(pa.concat_arrays([pa.nulls(k, pa.int64()), pa.array(x[own])]) for x in (rows, starts, ends)),
                pa.concat_arrays([pa.nulls(k, pa.int32()), pa.array(bits.astype(np.int32))])],
                names=["fragment", "digits", "rows", "starts", "ends", "many", "row", "start", "end", "bits"])

    return run


def _unpack(table: pa.Table, name: str, kind) -> np.ndarray:
    return _joined([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)], kind)


def _equal_digits(fragments: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """The runs of one fragment that share their digit with another."""
        packed = pc.is_valid(table.column("digits"))
        blobs, flagged = table.filter(packed), table.filter(pc.invert(packed)).select(["row", "start", "end", "bits"])
        digits, many = _unpack(blobs, "digits", np.uint64), _unpack(blobs, "many", bool)
        order = np.argsort(digits, kind="stable")
        same = np.diff(digits[order]) == 0
        again, ahead = np.r_[False, same][:len(order)], np.r_[same, False][:len(order)]
        hit = again | ahead | many[order]
        bits = np.full(len(order), GRAM_REPEATS, np.int32)
        if key[0].as_py() >= fragments:
            bits = np.where(again, RUN_REPEATS, RUN_REPEATS | STANDS_FOR_COPIES).astype(np.int32)
        pick = order[hit]
        found = pa.table({n: _unpack(blobs, f"{n}s", np.int64)[pick] for n in ("row", "start", "end")} | {"bits": bits[hit]})
        return pa.concat_tables([flagged, found])

    return run


def _second_digits(length: int, fragments: int):
    block = max(1, length // BLOCK_SHARE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sent = batch.column(0).to_numpy(), batch.column(2)
            fragment, row, start, segments = [], [], [], []
            wanted = np.repeat(np.arange(batch.num_rows), np.diff(sent.offsets.to_numpy())) << 32 | sent.flatten().to_numpy()
            for first, data, offsets in text_blocks(batch):
                sums = prefix_sums(data)
                gram, a, b = suffix_runs(sums, offsets, length)
                text = np.searchsorted(offsets, a, "right") - 1
                keep = np.isin((first + text) << 32 | (a - offsets[text]), wanted)
                common = []
                for g, x, y, t in zip(*(v[keep].tolist() for v in (gram, a, b, text))):
                    while x <= y:
                        # suffixes in one block of distances to the gram; all hold the bytes from the last one's start on
                        last = g - (g - x) // block * block
                        stop = min(y, last)
                        common.append((last, last - block + 1 + length))
                        row.append(ids[first + t])
                        start.append(x - int(offsets[t]))
                        segments.append(data[x:stop + length].tobytes())
                        x = stop + 1
                if common:
                    fragment += (range_hashes(sums, *np.array(common).T) % np.uint64(fragments)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(fragment, pa.int32()), pa.array(row, pa.int64()), pa.array(start, pa.int64()),
                                              pa.array(segments, pa.binary())], names=["fragment", "row", "start", "bytes"])

    return run


def _full_depth(length: int):
    def run(table: pa.Table) -> pa.Table:
        """Where the suffixes of one fragment equal another one through ``length`` bytes."""
        hashes, segment, shift, base = [], [], [], 0
        for batch in table.select(["bytes"]).to_batches(max_chunksize=2000):
            sizes = np.array([len(x.as_buffer()) for x in batch.column(0)])
            data = np.frombuffer(b"".join(x.as_buffer() for x in batch.column(0)), np.uint8)
            sums, offsets = prefix_sums(data), np.r_[0, np.cumsum(sizes)]
            count = sizes - length + 1
            which = np.repeat(np.arange(len(sizes)), count)
            own = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[which] + own
            hashes.append(range_hashes(sums, at, at + length))
            segment.append((which + base).astype(np.int32))
            shift.append(own.astype(np.int32))
            base += len(sizes)
        hashes, segment, shift = np.concatenate(hashes), np.concatenate(segment), np.concatenate(shift)
        order = np.argsort(hashes, kind="stable")
        same = np.diff(hashes[order]) == 0
        repeated = np.zeros(len(order), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        at = np.flatnonzero(repeated)
        new = np.r_[True, (np.diff(at) > 1) | (np.diff(segment[at]) != 0)][:len(at)]
        first, last = at[new], at[np.r_[new[1:], True][:len(at)]]
        rows, starts = table.column("row").to_numpy()[segment[first]], table.column("start").to_numpy()[segment[first]]
        return pa.table({"row": rows, "start": starts + shift[first], "end": starts + shift[last] + length})

    return run


def repeated_places(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, places) for ``texts`` (row BIGINT, text): byte ranges, start and end, whose union is to be removed."""
    parts = shuffle_partitions(texts.sparkSession)
    flags = (texts.mapInArrow(_first_digits(length, parts), _ENTRIES).groupBy("fragment").applyInArrow(_equal_digits(parts), _FLAGS)
             .groupBy("row", "start").agg(F.max("end").alias("end"), F.bit_or("bits").alias("bits")))
    flags = written(flags, "repeat-runs")
    alone = F.expr(f"bits = {GRAM_REPEATS} or bits & {STANDS_FOR_COPIES} > 0")
    sent = flags.where(alone).groupBy("row").agg(F.collect_list("start").alias("sent"))
    segments = texts.join(sent, "row").select("row", "text", "sent").mapInArrow(_second_digits(length, parts), _SEGMENTS)
    deep = segments.groupBy("fragment").applyInArrow(_full_depth(length), _PLACES)
    return (flags.where(F.expr(f"bits & {RUN_REPEATS} > 0")).select("row", "start", "end").union(deep)
            .groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("places")))


def kept_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """What is left of ``data`` without the given ranges, and the number of maximal runs removed."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, places in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            kept, spans = data, 0
            if places.is_valid:
                kept, spans = kept_bytes(data, *(places.values.field(i).to_numpy() for i in range(2)))
            rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every text without the bytes that a repeated string of ``length`` bytes covers.

    ``documents`` has doc_id and text; other columns are ignored. Returns (doc_id, n_bytes, n_removed, n_spans,
    kept_sha256, kept) per row: the size in UTF-8, the bytes removed and their maximal runs, and what is left, which may
    begin or end within a character, with its digest. Strings are judged on the input; they may overlap, and lie in one
    text or two. NULL counts as empty. Repeated rows are copies of each other; an empty table gives an empty result.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    places = repeated_places(rows.select("row", "text"), length)
    return rows.join(places, "row", "left").select("doc_id", "text", "places").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats_from(spark: SparkSession, tables: str) -> DataFrame:
    """What removing repeated strings of 400 bytes does to all documents, with the text that is left."""
    rest = remove_repeats(spark.read.parquet(table_path(tables, "documents")))
    # a character cut in two becomes a replacement character
    return rest.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
