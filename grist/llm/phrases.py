"""Phrases that occur more often than their parts suggest, found by joining sorted occurrence relations.

An occurrence relation says where the phrases of one length start. It is kept as a table of blocks of text: the words of
a block in order, with a gap between pieces of text, and the places where phrases start. Places next to each other
always belong to one piece. Each round

1. merge-joins the relation with itself at adjacent places, which gives the phrases that are one word longer,
2. counts them, within blocks first and then over all blocks,
3. and semi-joins the relation with the frequent ones, so that only these are extended further. Blocks are told which
   of their phrases are rare: the more text there is, the fewer of them are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grist.llm.scratch import discard, shuffle_partitions, written
from grist.llm.textblocks import text_blocks, word_bounds
from grist.sources.tables import table_path

#: bytes of text whose phrases are counted together before they leave their task
BLOCK = 8 << 20
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_IN_WORD = ~np.isin(np.arange(256), list(PIECE_ENDS + b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_WORDS = "block long, code int, lang string, word string, n long, words binary"


def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of text, the code of the word at each place, and the language, word and count behind each code."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        lang_of, lang_names = langs.indices.to_numpy(), langs.dictionary
        for first, data, offsets in text_blocks(batch, size=BLOCK):
            starts, ends = word_bounds(data, offsets, _IN_WORD)
            if not len(starts):
                continue
            size = np.r_[0, np.cumsum(ends - starts)]
            letters = _LOWER[data[_IN_WORD[data]]]
            words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(size), pa.py_buffer(letters)]).dictionary_encode()
            text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
            keys = words.indices.to_numpy().astype(np.int64) * len(lang_names) + lang_of[first + text_of]
            distinct, codes, times = np.unique(keys, return_inverse=True, return_counts=True)
            piece = np.cumsum(_ENDS_PIECE[data])[starts]
            gaps = np.cumsum((np.diff(piece, prepend=piece[0]) > 0) | (np.diff(text_of, prepend=text_of[0]) > 0))
            places = np.full(len(starts) + gaps[-1], -1, np.int32)
            places[np.arange(len(starts)) + gaps] = codes
            yield pa.RecordBatch.from_arrays(
                _with_block(block, [pa.array(np.arange(len(distinct), dtype=np.int32)), lang_names.take(pa.array(distinct % len(lang_names))).cast(pa.string()),
                                    words.dictionary.take(pa.array(distinct // len(lang_names))).cast(pa.string()), pa.array(times)], [places]),
                names=["block", "code", "lang", "word", "n", "words"])
            block += 1


def _packed(array: np.ndarray) -> bytes:
    """The first bytes of all elements, then their second ones and so on, compressed: most high bytes are equal."""
    return zstandard.ZstdCompressor(level=1).compress(array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes())


def _unpacked(value: pa.BinaryScalar, kind: type) -> np.ndarray:
    if not value.is_valid:
        return np.zeros(0, kind)
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(value.as_buffer()), np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _with_block(block: int, groups: list[pa.Array], arrays: list[np.ndarray]) -> list[pa.Array]:
    """Columns with a row for each group, and a last row that holds the arrays of the whole block."""
    rows = len(groups[0])
    return [pa.array(np.full(rows + 1, block)), *(pa.concat_arrays([g, pa.nulls(1, g.type)]) for g in groups),
            *(pa.concat_arrays([pa.nulls(rows, pa.binary()), pa.array([_packed(a) if len(a) else None], pa.binary())]) for a in arrays)]


def _phrases_at(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases of ``length`` words that start at places ``at``: a code for each place, then for each code an example and its count."""
    codes, width = words[at].astype(np.int64), int(words.max(initial=0)) + 1
    first = times = np.zeros(0, np.int64)
    for i in range(1, length):
        _, first, codes, times = np.unique(codes * width + words[at + i], return_index=True, return_inverse=True, return_counts=True)
    return codes, at[first], times


def _columns(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def _relation(length: int) -> str:
    return f"block long, code int, {', '.join(f'{c} long' for c in _columns(length))}, n long, words binary, ids binary, starts binary"


def _longer(length: int, last: bool):
    """Takes a block's relation of phrases one word shorter and what is known of them, gives the one of ``length`` words."""
    def run(block: pa.Table) -> pa.Table:
        whole = pc.is_valid(block.column("words"))
        state, told = block.filter(whole), block.filter(pc.invert(whole))
        codes = told.column("code").to_numpy()
        words = _unpacked(state.column("words")[0], np.int32)
        if length == 2:
            # told: ids of the frequent words; one more entry stands for a gap, whose code is -1
            ids = told.column("id").to_numpy()
            renamed = np.full(max(int(words.max()), int(codes.max(initial=0))) + 2, -1, np.int32)
            renamed[codes] = np.arange(len(codes), dtype=np.int32)
            words = renamed[words]
            frequent = words >= 0
        else:
            # told: phrases that are rare
            ids = _unpacked(state.column("ids")[0], np.int64)
            frequent = np.unpackbits(_unpacked(state.column("starts")[0], np.uint8), count=len(words)).astype(bool)
            at = np.flatnonzero(frequent)
            found, examples, _ = _phrases_at(words, at, length - 1)
            rare = np.zeros(len(examples), bool)
            rare[codes] = True
            frequent[at[rare[found]]] = False
        starts = frequent & np.r_[frequent[1:], False]
        _, examples, times = _phrases_at(words, np.flatnonzero(starts), length)
        groups = [pa.array(np.arange(len(examples), dtype=np.int32)), *(pa.array(ids[words[examples + i]]) for i in range(length)), pa.array(times)]
        # nothing extends the longest phrases
        arrays = [words[:0]] * 3 if last else [words, ids, np.packbits(starts)]
        return pa.Table.from_arrays(_with_block(block.column("block")[0].as_py(), groups, arrays),
                                    names=["block", "code", *_columns(length), "n", "words", "ids", "starts"])

    return run


def _extended(relation: DataFrame, known: DataFrame, length: int, last: bool) -> DataFrame:
    """The relation of phrases of ``length`` words, from the one of shorter ones and the codes ``known`` for its blocks."""
    state = relation.where("words is not null").select("block", "words", *(["ids", "starts"] if length > 2 else []))
    return state.unionByName(known, allowMissingColumns=True).groupBy("block").applyInArrow(_longer(length, last), _relation(length))


def frequent_phrases(documents: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, list[DataFrame]]:
    """(lang, n) with all words of each language, and a table of frequent phrases for each length from 1 to ``longest``.

    A table holds the ids of the words (w0, w1, ...), lang, words, f (occurrences), and the f of what the phrase starts
    with (``heads``, from one word to all) and ends with (``tails``).
    """
    texts = documents.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    relation = written(texts.mapInArrow(_word_places, _WORDS), "phrase-places", "zstd")
    groups = relation.where("code is not null")
    totals = written(groups.groupBy("lang").agg(F.sum("n").alias("n")), "phrase-totals")
    words = groups.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    tables = [written(words.select(F.monotonically_increasing_id().alias("w0"), "lang", F.array("word").alias("words"), "f",
                                   F.array("f").alias("heads"), F.array("f").alias("tails")), "phrases")]
    ids = tables[0].select("lang", F.col("words")[0].alias("word"), F.col("w0").alias("id"))
    known = groups.join(ids, ["lang", "word"]).select("block", "code", "id")
    for length in range(2, longest + 1):
        longer = written(_extended(relation, known, length, length == longest), "phrase-places", "zstd")
        discard(relation)
        relation, keys = longer, _columns(length)
        groups = relation.where("code is not null")
        counted = written(groups.groupBy(*keys).agg(F.sum("n").alias("f")).where(F.col("f") >= min_count), "phrase-counts")
        start = tables[-1].select(*keys[:-1], "lang", F.col("words").alias("first"), "heads")
        end = tables[-1].select(*(F.col(c).alias(d) for c, d in zip(keys, keys[1:])), F.col("words").alias("last"), "tails")
        tables.append(written(counted.join(start, keys[:-1]).join(end, keys[1:]).select(
            *keys, "lang", F.concat("first", F.slice("last", -1, 1)).alias("words"), "f",
            F.concat("heads", F.array("f")).alias("heads"), F.concat("tails", F.array("f")).alias("tails")), "phrases"))
        known = groups.join(counted, keys, "left_anti").select("block", "code")
    discard(relation)
    return totals, tables


def collocations(documents: DataFrame, longest: int = 3, min_count: int = 10, held_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Texts are cut into pieces at marks and line ends, and pieces into words at spaces and tabs, with A to Z taken as a
    to z. A phrase has 2 to ``longest`` words of one piece and occurs at least ``min_count`` times. Cutting it in two
    gives a score of ``floor(1000000 * f * f / (l * r))``, with l and r the occurrences of both parts; its weakest cut
    counts, of equal ones the first. A phrase is left out if a longer one holds it and has ``held_percent`` % of its
    occurrences. Returns (lang, rank, phrase, a, l, r, n, score): a is f, n the number of words of the language. Phrases
    are ranked by score, a and their bytes. NULL texts have no words, texts without a lang count as ``und``, repeated
    rows count again, and an empty table gives an empty result.
    """
    totals, tables = frequent_phrases(documents, longest, min_count)
    big = "cast({} as decimal(19, 0))"
    score = f"(1000000 * {big.format('f')} * {big.format('f')}) div ({big.format('heads[k - 1]')} * {big.format('tails[size(words) - k - 1]')})"
    weakest = f"array_min(transform(sequence(1, size(words) - 1), k -> struct({score} as score, k, heads[k - 1] as l, tails[size(words) - k - 1] as r)))"
    found = []
    for length in range(2, longest + 1):
        phrases = tables[length - 1]
        if length < longest:
            keys = _columns(length)
            parts = [tables[length].select(*(F.col(f"w{i + shift}").alias(c) for i, c in enumerate(keys)), F.col("f").alias("longer")) for shift in (0, 1)]
            held = parts[0].union(parts[1]).groupBy(*keys).agg(F.max("longer").alias("longer"))
            phrases = phrases.join(held, keys, "left").where(f"longer is null or 100 * longer < {held_percent} * f")
        found.append(phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), F.expr(weakest).alias("cut")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    best = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # first in parts of a language, so that no task has to sort all of its phrases
    share = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(documents.sparkSession)))
    for by in (["lang", share], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*best))).where(F.col("rank") <= top)
    return rows.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_from(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words per language, over all documents."""
    return collocations(spark.read.parquet(table_path(tables, "documents")))
