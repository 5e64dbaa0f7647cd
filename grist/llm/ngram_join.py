"""Similarity join of texts on their word n-grams, by vertical partitioning.

Two texts link when the Jaccard similarity of their sets of distinct n-grams reaches a threshold, tested in
whole numbers: ``100 * |a & b| >= percent * |a | b|``. The n-grams have one global order, their hash values,
and that order is cut into fragments. Overlaps are counted inside one fragment at a time and summed afterwards,
so neither a text nor a group of copies has to be in one place.

1. *Sift*. A text that links with another shares most of its n-grams, so among its n-grams in the first part of
   the order no more than ``n * (100 - percent) / 100`` may be its own alone. One pass over the fragments of that
   part counts the shared ones per text. Unique texts, nearly all of a corpus, go no further.
2. *Classes*. Texts with equal sets become one class.
3. *Candidates*. Ordered from rare to common, two linked sets share one of their first few n-grams. Texts that
   reach each other through these form a family.
4. *Rounds*. Pairs are proposed, their overlaps counted in the cells (family, fragment), and links merged into
   components: first every class with the smallest one that shares a leading n-gram, then the members of each
   smaller component with a few members of the largest one it touches, and last, in full, all pairs that share a
   leading n-gram early enough in both, still lie in different components and have enough n-grams that others share.
   Pairs inside a component can't change it and are never formed, so a large group of near copies costs about its size,
   not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from grist.llm.components import connected_components
from grist.llm.scratch import discard, shuffle_partitions, written
from grist.llm.textblocks import mix, shingle_sets, slices
from grist.sources.tables import table_path

SIFTED_SHARE = 0.4
#: n-grams of a family that one cell holds, about
CELL_NGRAMS = 1_000_000
DELEGATES = 6
BOUND_PARTS = 32
#: the last, full round comes once it would form no more than so many pairs for each row of leading n-grams, once a round
#: leaves more than half of what there was, or after MERGE_ROUNDS
PAIRS_PER_ROW = 2
MERGE_ROUNDS = 6

#: the sets are ranked in so many parts, one after the other, so that only one part's n-grams lie in shuffle files at a time
RANKED_PARTS = 4

#: bytes of text, or of n-grams, that a task turns into arrays at a time
AT_ONCE = 4 << 20

_POSTINGS = "fragment int, ngrams binary, ids binary, doc_id long, n_shingles long, own long"
_FIGURES = "share int, ids binary, n binary, own binary, shared binary"


def _sift_rows(size: int, percent: int, fragments: int):
    """Per batch: one row of packed (n-gram, text) per fragment, and one row of figures per text."""
    limit = np.uint64(int(SIFTED_SHARE * 2 ** 64))
    width = np.uint64(int(limit) // fragments + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", AT_ONCE)):
            ids = batch.column(0).to_numpy()
            sets = list(shingle_sets(batch, "text", size))
            n = np.array([len(s) for s in sets], np.int64)
            low = [s[:np.searchsorted(s, limit)] for s in sets]
            held = np.array([len(s) for s in low], np.int64)
            grams, rows = np.concatenate(low), np.repeat(np.arange(len(ids)), held)
            order = np.argsort(grams, kind="stable")
            grams, rows = grams[order], rows[order]
            heads = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, int)
            times = np.diff(np.r_[heads, len(grams)])
            # n-grams that this batch repeats are counted here and told to the others once, without a text
            shared = np.bincount(rows[np.repeat(times > 1, times)], minlength=len(ids))
            own = shared - held + n * (100 - percent) // 100
            grams, owner = grams[heads], np.where(times > 1, -1, rows[heads])
            cuts = np.searchsorted(grams, np.arange(fragments + 1, dtype=np.uint64) * width)
            out = []
            for f, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if a < b:
                    by_text = np.argsort(owner[a:b], kind="stable") + a
                    of = owner[by_text]
                    out.append((f, grams[by_text].tobytes(), np.where(of < 0, -1, ids[of]).tobytes()))
            frags, blobs, owners = zip(*out) if out else ((), (), ())
            k, m = len(out), len(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([*frags, *(np.arange(m) % fragments).tolist()], pa.int32()),
                pa.array([*blobs, *[None] * m], pa.binary()), pa.array([*owners, *[None] * m], pa.binary()),
                *(pa.concat_arrays([pa.nulls(k, pa.int64()), pa.array(x)]) for x in (ids, n, own))],
                names=["fragment", "ngrams", "ids", "doc_id", "n_shingles", "own"])

    return run


def _arrays(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The packed arrays of a column, one behind the other."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in table.column(column))])


def _shared_in_fragment(shares: int):
    """The figures of the texts dealt here, and how many n-grams of this fragment each text shares with another.

    They leave in packed arrays, one for each share of the texts, not in a row per text and fragment.
    """
    def run(table: pa.Table) -> pa.Table:
        packed = pc.is_null(table.column("doc_id"))
        blobs, plain = table.filter(packed), table.filter(pc.invert(packed))
        grams, ids = _arrays(blobs, "ngrams", np.uint64), _arrays(blobs, "ids", np.int64)
        order = np.argsort(grams, kind="stable")
        grams, ids = grams[order], ids[order]
        same = grams[1:] == grams[:-1]
        shared = (np.r_[same, False] | np.r_[False, same])[:len(ids)]
        texts, times = np.unique(ids[shared & (ids >= 0)], return_counts=True)
        none = np.zeros(len(texts), np.int64)
        own = plain.column("own").to_numpy()
        columns = [np.r_[plain.column("doc_id").to_numpy(), texts], np.r_[plain.column("n_shingles").to_numpy(), none - 1],
                   np.r_[own, none], np.r_[np.zeros(len(own), np.int64), times]]
        share = (mix(columns[0].astype(np.uint64)) % np.uint64(shares)).astype(np.int32)
        order = np.argsort(share, kind="stable")
        dealt, first = np.unique(share[order], return_index=True)
        ends = [*first[1:], len(order)]
        return pa.table([pa.array(dealt), *(pa.array([c[order[i:j]].tobytes() for i, j in zip(first, ends)], pa.binary()) for c in columns)],
                        names=["share", "ids", "n", "own", "shared"])

    return run


def _scores(table: pa.Table) -> pa.Table:
    """The figures of each text of a share, put together."""
    ids, at = np.unique(_arrays(table, "ids", np.int64), return_inverse=True)
    n, own, shared = (_arrays(table, c, np.int64) for c in ("n", "own", "shared"))
    most, allowed, total = np.zeros(len(ids), np.int64), np.full(len(ids), np.iinfo(np.int64).min), np.zeros(len(ids), np.int64)
    figures = n >= 0
    np.maximum.at(most, at[figures], n[figures])
    np.maximum.at(allowed, at[figures], own[figures])
    np.add.at(total, at, shared)
    return pa.table({"doc_id": ids, "n_shingles": most, "score": allowed + total})


def sift(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, score) of every text; only those with a score of 0 or more can have a link."""
    parts = shuffle_partitions(texts.sparkSession)
    return (texts.mapInArrow(_sift_rows(size, percent, parts), _POSTINGS).groupBy("fragment").applyInArrow(_shared_in_fragment(parts), _FIGURES)
            .groupBy("share").applyInArrow(_scores, "doc_id long, n_shingles long, score long"))


def _packed_sets(size: int):
    """The greatest set of each doc_id, from rows in order of doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets = [], []

        def packed(count: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids[:count], pa.int64()), pa.array(sets[:count], pa.binary())], names=["doc_id", "ngrams"])

        for batch in (part for whole in batches for part in slices(whole, "text", AT_ONCE)):
            for doc_id, ngrams in zip(batch.column(0).to_pylist(), shingle_sets(batch, "text", size)):
                if ids and ids[-1] == doc_id:
                    sets[-1] = max(sets[-1], ngrams.tobytes(), key=lambda x: (len(x), x))
                else:
                    ids.append(doc_id)
                    sets.append(ngrams.tobytes())
            # the next batch may go on with the last doc_id
            yield packed(max(len(ids) - 1, 0))
            ids, sets = ids[-1:], sets[-1:]
        yield packed(len(ids))

    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "ngrams", AT_ONCE)):
        sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(1)]
        if sets:
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])),
                                              pa.array(np.concatenate(sets))], names=["doc_id", "ngram"])


def ngram_counts(classes: DataFrame) -> DataFrame:
    """(ngram, df) of the n-grams in more than one set."""
    return classes.mapInArrow(_unpacked, "doc_id long, ngram long").groupBy("ngram").agg(F.count("*").alias("df")).where("df > 1")


def leading_ngrams(classes: DataFrame, often: DataFrame, percent: int) -> DataFrame:
    """(ngram, doc_id, n, place, parts) for the n-grams through which a set can meet a linked one.

    ``often`` holds the ``ngram_counts`` of all sets, of which ``classes`` may be a part.

    Sets of n and m n-grams that link have at least ``percent`` % of n in common, so with the n-grams in one
    global order they share one of the first ``n - ceil(n * percent / 100) + 1``. The order is from rare to common,
    and ``place`` counts from 1.
    """
    single = classes.mapInArrow(_unpacked, "doc_id long, ngram long")
    # joined once the n-grams lie with their texts, so that no n-gram carries the size of its set through the shuffles
    sizes = classes.select("doc_id", (F.octet_length("ngrams") / 8).cast("long").alias("n"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("df", "ngram"))
    shared = F.count("*").over(Window.partitionBy("doc_id"))
    parts = F.array(*(F.count_if(F.pmod("ngram", F.lit(BOUND_PARTS)) == i).over(Window.partitionBy("doc_id")).cast("int") for i in range(BOUND_PARTS)))
    lead = F.expr(f"n - (n * {percent} + 99) div 100 + 1")
    return (single.join(often, "ngram").withColumn("rank", rank).withColumn("shared", shared).withColumn("parts", F.when(F.col("rank") == 1, parts))
            .join(sizes, "doc_id").where(F.col("rank") <= lead - (F.col("n") - F.col("shared"))).where(f"100 * shared >= {percent} * n")
            .select("ngram", "doc_id", "n", F.expr("n - shared + rank").alias("place"), "parts"))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every set cut at the fragment borders of its family."""
    for batch in batches:
        ids, families, frags = (batch.column(i).to_numpy() for i in range(3))
        out = []
        for i, blob in enumerate(batch.column(3)):
            grams = np.frombuffer(blob.as_buffer(), np.uint64)
            step = 2 ** 64 // int(frags[i]) + 1
            cuts = np.searchsorted(grams, np.array([k * step for k in range(int(frags[i]))], np.uint64))
            for f, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(grams)])):
                out.append((families[i], f, ids[i], len(grams), grams[a:b].tobytes()))
        columns = zip(*out) if out else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["family", "fragment", "doc_id", "n", "ngrams"])


def _cell_overlaps(segments: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Shared n-grams of each pair within the cells of this task, with the two set sizes."""
    if not len(pairs):
        return pd.DataFrame({"a": [], "b": [], "sizes": [], "part": []}).astype("int64")
    held = {(f, d): np.frombuffer(g, np.uint64) for f, d, g in zip(segments["fragment"], segments["doc_id"], segments["ngrams"])}
    n = dict(zip(segments["doc_id"], segments["n"]))
    part, last, mine = [], None, None
    pairs = pairs.sort_values(["fragment", "a"], kind="stable")
    for f, a, b in zip(pairs["fragment"], pairs["a"], pairs["b"]):
        if (f, a) != last:
            last, mine = (f, a), held[f, a]
        theirs = held[f, b]
        at = np.searchsorted(mine, theirs)
        part.append(int(np.count_nonzero(mine[np.minimum(at, len(mine) - 1)] == theirs)) if len(mine) else 0)
    return pd.DataFrame({"a": pairs["a"], "b": pairs["b"], "sizes": pairs["a"].map(n) + pairs["b"].map(n), "part": part})


def count_links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` (a, b, family, frags) whose summed overlap reaches the threshold."""
    parts = shuffle_partitions(pairs.sparkSession)
    cell = F.pmod(F.xxhash64("family", "fragment"), F.lit(4 * parts)).alias("cell")
    spread = pairs.select("a", "b", "family", F.explode(F.sequence(F.lit(0), F.col("frags") - 1)).alias("fragment"))
    counted = (segments.select(cell, "fragment", "doc_id", "n", "ngrams").groupBy("cell")
               .cogroup(spread.select(cell, "fragment", "a", "b").groupBy("cell"))
               .applyInPandas(_cell_overlaps, "a long, b long, sizes long, part long"))
    return (counted.groupBy("a", "b").agg(F.first("sizes").alias("sizes"), F.sum("part").alias("common"))
            .where(f"100 * common >= {percent} * (sizes - common)").select("a", "b"))


def _components_of_classes(classes: DataFrame, sets: DataFrame, percent: int, cell_ngrams: int, rounds: int) -> DataFrame:
    """(node, root) of the classes that link with another class.

    ``classes`` are read from the written table ``sets``, which goes once its n-grams lie in segments.
    """
    often = written(ngram_counts(classes), "ngram-counts")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(RANKED_PARTS))
    leads = [written(leading_ngrams(classes.where(part == i), often, percent), "ngram-lead") for i in range(RANKED_PARTS)]
    discard(often)
    lead = reduce(DataFrame.union, leads)
    star = (lead.join(lead.groupBy("ngram").agg(F.min("doc_id").alias("a")), "ngram")
            .where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct())
    star = written(star, "ngram-star")
    family = connected_components(star)
    family = family.union(family.select("root", "root").distinct()).toDF("doc_id", "family")
    member = classes.join(family, "doc_id").withColumn("n", F.octet_length("ngrams") / 8)
    sizes = member.groupBy("family").agg(F.ceil(F.sum("n") / cell_ngrams).cast("int").alias("frags"))
    member = member.join(sizes, "family")
    segments = written(member.select("doc_id", "family", "frags", "ngrams").mapInArrow(
        _segments, "family long, fragment int, doc_id long, n long, ngrams binary"), "ngram-segments")
    shared = lead.where("parts is not null").select("doc_id", F.col("parts").alias("s"))
    member = written(member.join(shared, "doc_id").select("doc_id", "family", "frags", F.col("n").cast("long").alias("n"), "s"), "ngram-members")
    discard(sets)
    of_a = member.select(F.col("doc_id").alias("a"), "family", "frags")
    nearest = star.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    # two sets have no more in common than the lesser count of each part allows
    most = "aggregate(zip_with(s, t, (x, y) -> least(x, y)), 0, (sum, x) -> sum + x)"
    links, before = written(count_links(nearest.join(of_a, "a"), segments, percent), "ngram-links"), None
    found = [links]
    for turn in range(rounds + 1):
        root = connected_components(links).withColumnRenamed("node", "doc_id")
        now = member.join(root, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
        now = written(now, "ngram-roots")
        meets = lead.join(now.select("doc_id", "root"), "doc_id").groupBy("ngram", "root").agg(F.count("*").alias("k"))
        parted = (meets.groupBy("ngram").agg(F.sum("k").alias("all"), F.max_by("root", F.struct("k", "root")).alias("other"),
                                             F.max("k").alias("most")).where("most < all"))
        left, held = (x.first()[0] or 0 for x in (parted.agg(F.sum(F.expr("(all - most) * all"))), lead.agg(F.count("*"))))
        last = turn == rounds or left <= PAIRS_PER_ROW * held or (before is not None and left > before / 2)
        before = left
        if last:
            # only sets that share a leading n-gram can link: those outside the greatest component of its list with all others
            lists = lead.select("ngram", "doc_id", F.struct("n", "place").alias("of_b")).join(now.select("doc_id", "root"), "doc_id")
            few = lists.join(parted.select("ngram", "other"), "ngram").where("root <> other").select(
                "ngram", F.col("doc_id").alias("a"), F.col("root").alias("mine"), F.col("of_b").alias("of_a"))
            # of sets that link, what follows their first shared n-gram, itself included, holds all that they need in common
            needed = f"({percent} * (of_a.n + of_b.n) + {99 + percent}) div {100 + percent}"
            enough = F.expr(f"least(of_a.n - of_a.place, of_b.n - of_b.place) + 1 >= {needed}")
            met = (few.join(lists.withColumnRenamed("doc_id", "b"), "ngram").where("mine <> root").where(enough)
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
            proposed = (now.withColumnRenamed("doc_id", "a").join(met.distinct(), "a")
                        .join(now.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("s").alias("t")), "b"))
        else:
            touching = (meets.join(parted.select("ngram", "other", "most"), "ngram").where("root <> other")
                        .groupBy("root").agg(F.max_by("other", F.struct("most", "other")).alias("other")))
            draws = [F.min(F.struct(F.xxhash64("doc_id", F.lit(turn), F.lit(i)), "doc_id", "n", "s")) for i in range(DELEGATES)]
            drawn = F.array_distinct(F.transform(F.array(*draws), lambda d: F.struct(d["doc_id"].alias("b"), d["n"].alias("m"), d["s"].alias("t"))))
            to = now.groupBy(F.col("root").alias("other")).agg(drawn.alias("drawn")).select("other", F.inline("drawn"))
            proposed = now.withColumnRenamed("doc_id", "a").join(touching, "root").join(to, "other")
        pairs = (proposed.where(f"100 * least(n, m) >= {percent} * greatest(n, m)").where(F.expr(f"100 * {most} >= {percent} * (n + m - {most})")).select("a", "b", "family", "frags"))
        found.append(written(count_links(pairs, segments, percent), "ngram-links"))
        links = links.union(found[-1])
        discard(now)
        if last:
            components = connected_components(links)
            discard(*leads, star, segments, member, *found)
            return components


def ngram_components(documents: DataFrame, size: int = 5, percent: int = 75, cell_ngrams: int = CELL_NGRAMS,
                     rounds: int = MERGE_ROUNDS) -> DataFrame:
    """Groups of texts that links join, directly or through others.

    Returns (doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id BIGINT, text STRING; other
    columns are ignored): the number of distinct n-grams and the smallest doc_id that links reach, its own
    included. Words are runs of characters other than ASCII white space, A to Z taken as a to z. A text with
    fewer than ``size`` words is one n-gram. NULL, empty and blank texts have 0 and link with nothing; texts
    with equal sets link. An empty table gives an empty result. Rows without a doc_id can't be told apart and are
    left out; of several rows with one doc_id, the one with the most n-grams counts.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id is not null")
    figures = written(sift(texts, size, percent), "ngram-sift")
    near = figures.where("score >= 0 and n_shingles > 0").select("doc_id")
    # counting the rows of each doc_id brings them together as texts, so that the sets, which are larger, are never shuffled
    rows = F.count("*").over(Window.partitionBy("doc_id"))
    packed = texts.join(near, "doc_id", "left_semi").withColumn("rows", rows).mapInArrow(_packed_sets(size), "doc_id long, ngrams binary")
    packed = written(packed.withColumn("digest", F.unhex(F.sha2("ngrams", 256))), "ngram-sets")
    classes = packed.groupBy("digest").agg(F.min("doc_id").alias("class"))
    copies = written(packed.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class"), "ngram-copies")
    classes = copies.select("class").distinct()
    firsts = packed.join(classes.withColumnRenamed("class", "doc_id"), "doc_id", "left_semi").select("doc_id", "ngrams")
    root = _components_of_classes(firsts, packed, percent, cell_ngrams, rounds)
    member = (copies.join(root.withColumnRenamed("node", "class"), "class", "left")
              .select("doc_id", F.coalesce("root", "class").alias("component_id")))
    member = written(member, "ngram-components")
    discard(copies)
    return figures.join(member, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def ngram_components_from(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies among all documents: 5-word shingles, Jaccard similarity of at least 0.75."""
    return ngram_components(spark.read.parquet(table_path(tables, "documents")))
