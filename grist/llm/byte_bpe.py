"""Byte-level BPE: texts to token ids and back, by a segment tree over byte positions.

The text is cut into pieces by a split pattern. Within a piece, leaf ``i`` of the tree holds the rank of the pair
that starts at byte ``i``, joined with ``i`` itself, so the root is the leftmost pair of the lowest rank. Merging it
changes three leaves: the pair, the one before and the one that is gone; each change climbs one path to the root.
Short pieces are merged many at a time, one tree per row of an array. Pieces recur, so each task keeps the ids of
those it has seen.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.sources.tables import table_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: longer pieces get a tree of their own
SHORT = 64
#: pieces and stretches that a task keeps; in texts with many rare words most are never seen again
KEPT_PIECES = 200_000
#: pieces merged at once, whose trees are a few hundred bytes each
MERGED_AT_ONCE = 2_000
NONE = 1 << 40
OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search


class ByteBpe:
    """Ranks of a vocabulary; ``encode`` and ``decode`` agree with any implementation of the same ranks."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN):
        self.rank = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks_file.splitlines() if line)}
        self.token = {b: a for a, b in self.rank.items()}
        self.pieces = regex.compile(pattern).findall
        self.byte = np.array([self.rank[bytes([i])] for i in range(256)], np.int64)
        get = self.rank.get
        self.merged = {(a, b): r for t, r in self.rank.items() for i in range(1, len(t))
                       if (a := get(t[:i])) is not None and (b := get(t[i:])) is not None}
        self._hash_pairs()
        self.known: dict[str, bytes] = {}
        self.stretch: dict[str, bytes] = {}
        self.token_bytes = np.frombuffer(b"".join(token for _, token in sorted(self.token.items())), np.uint8)
        self.token_size = np.zeros(max(self.token) + 1, np.int64)
        self.token_size[sorted(self.token)] = [len(token) for _, token in sorted(self.token.items())]
        self.token_start = np.cumsum(self.token_size) - self.token_size

    def _hash_pairs(self) -> None:
        """A table with open addressing that arrays of pairs can be looked up in."""
        keys = np.array([a << 32 | b for a, b in self.merged], np.int64)
        ranks = np.array(list(self.merged.values()), np.int64)
        self.slot_bits = 63 - (len(keys).bit_length() + 2)
        slots = 1 << (63 - self.slot_bits)
        self.pair_keys, self.pair_ranks = np.full(slots, -1, np.int64), np.full(slots, NONE, np.int64)
        at = self._slot(keys)
        while len(keys):
            free = self.pair_keys[at] < 0
            self.pair_keys[at[free]] = keys[free]
            placed = self.pair_keys[at] == keys
            self.pair_ranks[at[placed]] = ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], (at[~placed] + 1) % slots

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key * np.int64(0x1E3779B97F4A7C15)) & np.int64(2 ** 63 - 1)) >> self.slot_bits

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; NONE where the pair doesn't merge or a side is missing."""
        key = np.where((a >= 0) & (b >= 0), a << 32 | b, np.int64(2 ** 62)).reshape(-1)
        at = self._slot(key)
        found = self.pair_keys[at]
        rank = self.pair_ranks[at]
        rank[found != key] = NONE
        look = np.flatnonzero((found != key) & (found >= 0))
        while len(look):
            at[look] = (at[look] + 1) % len(self.pair_keys)
            found = self.pair_keys[at[look]]
            hit = found == key[look]
            rank[look[hit]] = self.pair_ranks[at[look[hit]]]
            look = look[~hit & (found >= 0)]
        return rank.reshape(a.shape)

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of at most SHORT bytes, one tree per row; all arrays are flat, row after row."""
        width = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        size = np.array([len(p) for p in pieces])
        wide, none, count = width + 1, NONE * width, len(pieces)
        # one more column stands for "no neighbour"
        grid = np.full((count, wide), -1, np.int64)
        grid[:, :width] = np.where(np.arange(width) < size[:, None], self.byte[raw], -1)
        tree = np.empty((count, 2 * width), np.int64)
        tree[:, width:] = self._pair_rank(grid[:, :-1], grid[:, 1:]) * width + np.arange(width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        ids, tree = grid.reshape(-1), tree.reshape(-1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), count)
        before = np.tile(np.r_[width, np.arange(width)], count)
        rows = np.arange(count)
        while True:
            root = tree[rows * 2 * width + 1]
            open_rows = root < none
            rows, root = rows[open_rows], root[open_rows]
            if not len(rows):
                break
            rank, at = root // width, root % width
            line, top = rows * wide, rows * 2 * width
            gone = after[line + at]
            nxt, prev = after[line + gone], before[line + at]
            ids[line + at], ids[line + gone] = rank, -1
            after[line + at], before[line + nxt] = nxt, at
            tree[top + width + gone] = none
            tree[top + width + at] = self._pair_rank(rank, ids[line + nxt]) * width + at
            first = prev == width
            prev = np.where(first, at, prev)
            new = self._pair_rank(ids[line + prev], rank) * width + prev
            tree[top + width + prev] = np.where(first, tree[top + width + at], new)
            for leaf in (gone, at, prev):
                node = leaf + width
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    below = top + 2 * node
                    tree[top + node] = np.minimum(tree[below], tree[below + 1])
        left = ids.reshape(count, wide)[:, :width]
        packed = left[left >= 0].astype("<u4").tobytes()
        ends = np.cumsum(np.count_nonzero(left >= 0, axis=1) * 4).tolist()
        return [packed[i:j] for i, j in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for one piece of any length, with plain lists."""
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        ids, get, none = [*self.byte[np.frombuffer(piece, np.uint8)].tolist(), -1], self.merged.get, NONE * width
        after, before = [*range(1, n + 1), n], [n, *range(n)]
        tree = [none] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = get((ids[i], ids[i + 1]), NONE) * width + i
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            ids[at], ids[gone] = rank, -1
            nxt, prev = after[gone], before[at]
            after[at] = nxt
            before[nxt] = at
            for leaf, new in ((gone, NONE), (at, get((rank, ids[nxt]), NONE)), (prev, get((ids[prev], rank), NONE))):
                if leaf < n:
                    node = leaf + width
                    tree[node] = new * width + leaf
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Adds the ids of split pieces to the known ones."""
        short: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if len(raw) > SHORT:
                self.known[piece] = self._merge_long(raw)
            else:
                names, raws = short.setdefault((len(raw) - 1) // 8, ([], []))
                names.append(piece)
                raws.append(raw)
        for names, raws in short.values():
            for i in range(0, len(names), MERGED_AT_ONCE):
                self.known.update(zip(names[i:i + MERGED_AT_ONCE], self._merge_rows(raws[i:i + MERGED_AT_ONCE])))

    def _split(self, stretch: str) -> list[str]:
        """The pieces of a stretch; words of letters with at most one mark behind them need no pattern."""
        if stretch[0] == " ":
            if stretch[1:].isalpha():
                return [stretch]
            if stretch[-1] in ".,;:!?" and stretch[1:-1].isalpha():
                return [stretch[:-1], stretch[-1]]
        return self.pieces(stretch)

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        A space or newline between two characters that aren't white space always starts a piece, so a text is first
        cut there, and what lies between is looked up whole; only unknown stretches go through the split pattern.
        Texts with other white space, or more of it in a row, go through the pattern whole.
        """
        cut = []
        for text in texts:
            words = text.replace("\n", " \n").split(" ")
            if "" in words or "\n" in words or OTHER_SPACE(text):
                cut.append((None, self.pieces(text)))
            else:
                cut.append((words.pop(0), words))
        stretch, known = self.stretch, self.known
        wanted = set().union(*(words for first, words in cut if first is not None))
        if len(known) + len(stretch) + len(wanted) > KEPT_PIECES:
            known.clear()
            stretch.clear()
        split = {s: self._split(s if s[0] == "\n" else " " + s) for s in wanted.difference(stretch)}
        firsts = {first: self.pieces(first) for first, _ in cut if first}
        self._learn(set().union(*split.values(), *firsts.values(), *(pieces for first, pieces in cut if first is None)).difference(known))
        for s, pieces in split.items():
            stretch[s] = known[pieces[0]] if len(pieces) == 1 else b"".join([known[p] for p in pieces])
        return [b"".join(map(known.__getitem__, words)) if first is None else
                b"".join([*(known[p] for p in firsts[first]), *map(stretch.__getitem__, words)]) for first, words in cut]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed([text])[0], "<u4").tolist()

    def decode(self, packed: bytes) -> bytes:
        """The bytes that ids, packed as by ``encode_packed``, stand for."""
        ids = np.frombuffer(packed, "<u4")
        size = self.token_size[ids]
        ends = np.cumsum(size)
        return self.token_bytes[np.repeat(self.token_start[ids] - ends + size, size) + np.arange(ends[-1] if len(ids) else 0)].tobytes()


@lru_cache(maxsize=2)
def _codec(ranks_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks_file, pattern)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def runs_of_texts(texts: list[str], characters: int = 1 << 18) -> Iterator[list[str]]:
    """Consecutive texts together, about so many characters at a time; a longer text alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > characters:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def token_digests(documents: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encodes every text and decodes the ids again.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256) per row of ``documents``: digests of the ids as
    little-endian unsigned 32-bit integers and of the decoded bytes. NULL counts as empty, which has no token.
    Rows are handled alone, so repeated rows give repeated results and an empty table an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for batch in batches:
            n, ids, decoded = [], [], []
            for texts in runs_of_texts([t or "" for t in batch.column(1).to_pylist()]):
                for packed in codec.encode_packed(texts):
                    n.append(len(packed) // 4)
                    ids.append(hashlib.sha256(packed).hexdigest())
                    decoded.append(hashlib.sha256(codec.decode(packed)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                                              pa.array(decoded, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(documents: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``documents`` with a column ``token_ids`` (ARRAY<INT>) added, or replaced; NULL texts have no ids."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks_file)
    kept = documents.drop("token_ids")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for batch in batches:
            packed = [p for texts in runs_of_texts([t or "" for t in batch.column(at).to_pylist()]) for p in codec.encode_packed(texts)]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "token_ids"])

    return kept.mapInArrow(run, kept.withColumn("token_ids", F.lit(None).cast("array<int>")).schema)


def token_digests_from(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and round-trip digests of all documents, with the 50k byte-level vocabulary."""
    return token_digests(spark.read.parquet(table_path(tables, "documents")), read_ranks())
