"""Packing by powers of two: documents become training sequences without padding and without mixing.

The ids of a document are cut into pieces whose lengths are powers of two: as many of the greatest length as fit, then
one for each bit of the rest, longest first. Every piece is a sequence of its own, and pieces of one length share a
bucket, from which batches of equal length are drawn. So no sequence holds two documents, and none is padded.

Most words recur, so a text is first cut where the tokenizer always starts a new piece: before white space, and
between a letter and a mark. Only stretches not seen before go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grist.llm.textblocks import IN_WORD, text_blocks
from grist.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
LONGEST = 2048
END_ID = 1
KEPT_STRETCHES = 1_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def stretch_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where stretches start and end that a byte-level tokenizer encodes alone as it does in the whole text.

    There is no cut behind a character that may be white space outside ASCII, as that belongs to the same run.
    """
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    if len(data) < 2:
        return np.flatnonzero(bounds)
    now, last = data[1:], data[:-1]
    white = ~IN_WORD[now] & IN_WORD[last]
    at = np.flatnonzero(white & ((last >= 128) | (last < 32))) + 1
    lead = data[np.maximum(at - 3, 0)]
    unsure = at[(data[at - 1] < 32) | (data[np.maximum(at - 2, 0)] == 0xC2) | (lead >= 0xE1) & (lead <= 0xE3)]
    cut = white | _MARK[now] & _LETTER[last]
    cut[unsure - 1] = False
    bounds[1:-1] |= cut
    return np.flatnonzero(bounds)


class StretchEncoder:
    """A byte-level tokenizer that keeps the ids of the stretches it has seen."""

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        # entry 0 is the end of a document
        self.entry: dict[bytes, int] = {}
        self.ids, self.size, self.start = np.array([self.end_id], "<u4"), np.ones(1, np.int64), np.zeros(1, np.int64)

    def _learn(self, stretches: list[bytes]) -> None:
        # without the places of tokens in the text, which nothing here needs
        new = [e.ids for e in self.tokenizer.encode_batch_fast([s.decode() for s in stretches], add_special_tokens=False)]
        self.entry.update(zip(stretches, range(len(self.size), len(self.size) + len(new))))
        size = np.fromiter(map(len, new), np.int64, len(new))
        self.start = np.r_[self.start, len(self.ids) + np.cumsum(size) - size]
        self.size = np.r_[self.size, size]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(new), "<u4", size.sum())]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts of a block, each followed by the end id, and how many each text has."""
        bounds = stretch_bounds(data, offsets)
        entries = np.zeros(0, np.int64)
        if len(bounds) > 1:
            stretches = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
            _, ends, raw = stretches.dictionary.buffers()
            ends, raw = np.frombuffer(ends, np.int64)[:len(stretches.dictionary) + 1].tolist(), raw.to_pybytes()
            distinct = [raw[i:j] for i, j in pairwise(ends)]
            if len(self.entry) + len(distinct) > KEPT_STRETCHES:
                self._forget()
            found = np.fromiter(map(self.entry.get, distinct, repeat(-1)), np.int64, len(distinct))
            unseen = np.flatnonzero(found < 0)
            if len(unseen):
                found[unseen] = len(self.size) + np.arange(len(unseen))
                self._learn([distinct[i] for i in unseen])
            entries = found[stretches.indices.to_numpy()]
        ends = np.searchsorted(bounds, offsets[1:])
        entries = np.insert(entries, ends, 0)
        size = self.size[entries]
        done = np.cumsum(size)
        ids = self.ids[np.repeat(self.start[entries] - done + size, size) + np.arange(done[-1])]
        return ids, np.diff(np.r_[0, done[ends + np.arange(len(ends))]])


def binary_pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, length) of the pieces of documents with so many ``tokens``, in order."""
    whole = tokens // longest
    docs = np.arange(len(tokens))
    owner, start = [np.repeat(docs, whole)], [(np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)) * longest]
    length = [np.full(whole.sum(), longest)]
    for bit in range(longest.bit_length() - 1):
        has = docs[tokens >> bit & 1 == 1]
        owner.append(has)
        start.append(tokens[has] >> bit + 1 << bit + 1)
        length.append(np.full(len(has), 1 << bit))
    owner, start, length = map(np.concatenate, (owner, start, length))
    order = np.lexsort([start, owner])
    return owner[order], start[order], length[order]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str, end_id: int) -> StretchEncoder:
    return StretchEncoder(tokenizer, end_id)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer's description, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(documents: DataFrame, tokenizer: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Sequences of at most ``longest`` tokens, a power of two, from all texts; each holds one piece of one document.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset): where the piece starts in its document and
    its ids as little-endian unsigned 32-bit integers. ``doc_tokens`` counts the ids of the document with the
    ``end_id`` behind it; ``offset`` is 0, as pieces don't share sequences. Sorted by sequence_id, sequences of equal
    length lie together. NULL and empty texts have the end id only. Rows are packed one by one: repeated ones give
    repeated pieces under ids of their own, and an empty table gives none. ``tokenizer`` describes a byte-level
    tokenizer; strings of special tokens within a text are ordinary text.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(shared.value, end_id)
        used = np.zeros(longest.bit_length(), np.int64)
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, data, offsets in text_blocks(batch):
                ids, tokens = encoder.encode(data, offsets)
                owner, start, length = binary_pieces(tokens, longest)
                bucket = np.log2(length).astype(np.int64)
                number = np.empty(len(bucket), np.int64)
                for b in np.unique(bucket):
                    mine = np.flatnonzero(bucket == b)
                    number[mine] = used[b] + np.arange(len(mine))
                    used[b] += len(mine)
                ends = np.r_[0, np.cumsum(length * 4)].astype(np.int32)
                pieces = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + owner)), pa.array(start), pa.array(length), pieces, pa.array(tokens[owner]),
                    pa.array((bucket << 57) + part + number), pa.array(np.zeros(len(length), np.int64))],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


def write_buckets(packed: DataFrame, path: str) -> None:
    """Writes packed sequences as Parquet, with one folder ``length=...`` for each bucket."""
    packed.write.partitionBy("length").parquet(path)


def packed_digests_from(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum in place of the ids."""
    packed = pack_documents(spark.read.parquet(table_path(tables, "documents")), read_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
