"""Quality rules for texts: fixed limits, and robust outliers among texts of the same language and source.

Each text becomes a vector of transformed statistics: word length, symbols, marks and capitals per word. Per language
and source, a minimum-covariance-determinant estimate finds the centre and spread of the core, the half of the texts
whose spread is smallest; junk doesn't pull it as long as it is the smaller part. A text far from its core is rejected.
Texts of a source too small for an estimate are held against all texts of their language, and those of a language too
small against all texts.

The core is found by concentration steps: measure every text against the current estimate, keep the nearest half of
each group, estimate anew. The last estimate is taken from all texts near the core, as half of them alone say little
about the spread. Each step is a join with one small row per group and a grouped sum, so a group of any size is spread
over all tasks, and only sums meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.scratch import own_names, written
from grist.llm.text_figures import FIGURES, text_figures
from grist.llm.textblocks import text_blocks
from grist.sources.tables import table_path

GROUP = ("lang", "source")
#: a text is held against the first of these groups that has an estimate
LEVELS = (GROUP, ("lang",), ())
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: just over half, the least share that junk of under half can't fill
CORE = 0.51
#: squared Mahalanobis distance beyond which a text is rejected; normal vectors pass it once in 10 ** 9 or so
MAX_DISTANCE = 50.0
#: groups with fewer judged texts have no estimate of their own
MIN_GROUP = 20
#: least standard deviation of each statistic, so that a statistic equal in the whole core doesn't reject on its own
LEAST_SPREAD = (0.05, 0.1, 0.1, 0.1)
#: variances of the nearest 51 % of a normal sample in four dimensions are too small by this factor
CONSISTENCY = 2.077
#: squared distance within which 97.5 % of a normal sample lie, and the factor for their variances
NEAR, NEAR_CONSISTENCY = 11.143, 1.064
SIZE = len(LEAST_SPREAD)


def with_figures(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` and one column per FIGURES name, prefixed with ``figure_``."""
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                blocks = [text_figures(data, offsets) for _, data, offsets in text_blocks(batch.select([at]).rename_columns(["text"]))]
                more = [pa.array(np.concatenate([b[name] for b in blocks]).astype(np.int64)) for name in FIGURES]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *more], names=[*keep, *(f"figure_{n}" for n in FIGURES)])

    fields = documents.select(*keep).schema
    for name in FIGURES:
        fields = fields.add(f"figure_{name}", "long")
    return documents.mapInArrow(run, fields)


def _figure(name: str) -> Column:
    return F.col(f"figure_{name}")


def base_failed() -> Column:
    words = _figure("n_words")
    return (words < MIN_WORDS) | (100 * _figure("n_repeat_words") > MAX_REPEATED_PERCENT * words)


def statistics() -> list[Column]:
    """The vector of a text that has words."""
    words = F.greatest(_figure("n_words"), F.lit(1))
    return [F.log(_figure("word_chars") / words), *(F.log1p(10 * _figure(n) / words) for n in ("n_symbols", "n_marks", "n_upper"))]


def _group_key(level: tuple[str, ...]) -> Column:
    return F.to_json(F.struct(*level), {"ignoreNullFields": "false"}) if level else F.lit("{}")


def distance(centre: Column, inverse: Column, vector: list[Column]) -> Column:
    """Squared Mahalanobis distance, with the inverse covariance as a flat array, row after row."""
    off = [v - centre[i] for i, v in enumerate(vector)]
    total = F.lit(0.0)
    for i, a in enumerate(off):
        for j, b in enumerate(off):
            total = total + a * inverse[SIZE * i + j] * b
    return total


def _estimates(batches: Iterator[pa.RecordBatch], consistency: float) -> Iterator[pa.RecordBatch]:
    """(group, n, sums, sums of products) to (group, centre, inverse, spread), row by row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        n = batch.column(1).to_numpy().astype(float)[:, None]
        sums = np.array(batch.column(2).to_pylist(), float) / n
        products = np.array(batch.column(3).to_pylist(), float).reshape(-1, SIZE, SIZE) / n[:, :, None]
        spread = (products - sums[:, :, None] * sums[:, None, :]) * consistency + np.diag(np.square(LEAST_SPREAD))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums.tolist(), pa.list_(pa.float64())),
                                          pa.array(np.linalg.inv(spread).reshape(-1, SIZE * SIZE).tolist(), pa.list_(pa.float64())),
                                          pa.array(np.linalg.slogdet(spread)[1])], names=["group", "centre", "inverse", "spread"])


def core_estimates(figures: DataFrame) -> DataFrame:
    """(group, centre, inverse, spread) of each group of any of the LEVELS with at least MIN_GROUP judged texts.

    Starts from medians and the least spreads. A step never enlarges a group's spread, so the steps end: each group takes
    part until the logarithm of its own determinant no longer falls, whatever the others do.
    """
    vector = [F.col(f"x{i}") for i in range(SIZE)]
    rows = figures.where(~base_failed()).select(F.explode(F.array(*map(_group_key, LEVELS))).alias("group"),
                                                *(x.alias(f"x{i}") for i, x in enumerate(statistics())))
    rows = written(rows, "quality-vectors")
    start = F.array(*(F.lit(1 / s ** 2 if i == j else 0.0) for i, s in enumerate(LEAST_SPREAD) for j in range(SIZE)))
    now = (rows.groupBy("group").agg(F.count("*").alias("n"), F.array(*(F.percentile_approx(x, 0.5, 1000) for x in vector)).alias("centre"))
           .where(F.col("n") >= MIN_GROUP).select("group", "centre", start.alias("inverse"), F.lit(float("inf")).alias("spread")))
    now = written(now, "quality-core")
    ended = []

    def measured(now: DataFrame) -> DataFrame:
        return rows.join(now, "group").withColumn("d", distance(F.col("centre"), F.col("inverse"), vector))

    def estimated(core: DataFrame, consistency: float) -> DataFrame:
        sums = core.groupBy("group").agg(F.count("*").alias("n"), F.array(*(F.sum(x) for x in vector)).alias("sums"),
                                         F.array(*(F.sum(x * y) for x in vector for y in vector)).alias("products"))
        return written(sums.mapInArrow(lambda batches: _estimates(batches, consistency), now.schema), "quality-core")

    while True:
        far = measured(now)
        # written first, so that Spark knows how small it is and need not bring each group into one task
        cut = written(far.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("cut")), "quality-cut")
        new = estimated(far.join(cut, "group").where("d <= cut"), CONSISTENCY)
        fell = new.join(now.select("group", F.col("spread").alias("before")), "group").where("spread < before - 0.001").select(now.columns)
        fell = written(fell, "quality-core")
        ended.append(now.join(fell, "group", "left_anti"))
        if fell.isEmpty():
            return estimated(measured(written(reduce(DataFrame.union, ended), "quality-core")).where(F.col("d") <= NEAR), NEAR_CONSISTENCY)
        now = fell


def judged(figures: DataFrame, estimates: DataFrame) -> DataFrame:
    """``figures`` with ``base_failed`` and ``kept``; without any estimate there are no outliers."""
    out = figures
    for i, level in enumerate(LEVELS):
        known = estimates.select(F.col("group").alias(f"group_{i}"), F.struct("centre", "inverse").alias(f"core_{i}"))
        out = out.withColumn(f"group_{i}", _group_key(level)).join(known, f"group_{i}", "left")
    out = out.withColumn("core", F.coalesce(*(f"core_{i}" for i in range(len(LEVELS)))))
    far = F.coalesce(distance(F.col("core.centre"), F.col("core.inverse"), statistics()) > MAX_DISTANCE, F.lit(False))
    return out.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~far)


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Counts and verdict for every text.

    ``documents`` has doc_id, text, lang and source; other columns are ignored. Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed (under 50 words, or more than half of them in repeated windows
    of three) and kept. NULL and empty texts have no words and fail. NULL is a language, or source, of its own.
    Repeated rows are judged alike, each by itself; an empty table gives an empty result.
    """
    texts = documents.select("doc_id", *GROUP, "text")
    figures = written(with_figures(texts, ["doc_id", *GROUP]), "quality-figures")
    out = judged(figures, core_estimates(figures))
    return out.select("doc_id", *(_figure(n).alias(n) for n in FIGURES[:5]), "base_failed", "kept")


def kept_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their columns as they were, whatever their names.

    Texts are read twice, once for the estimates and once to be judged, and never shuffled. NULL and empty texts have no
    words and go; repeated rows are judged alike, and an empty table stays empty.
    """
    texts = documents.select(*GROUP, "text")
    estimates = core_estimates(with_figures(texts, list(GROUP)))
    renamed = documents.toDF(*own_names(documents, (*GROUP, "text")))
    return judged(with_figures(renamed, renamed.columns), estimates).where("kept").select(*renamed.columns).toDF(*documents.columns)


def quality_verdicts_from(spark: SparkSession, tables: str) -> DataFrame:
    """Quality figures and verdicts of all documents."""
    return quality_verdicts(spark.read.parquet(table_path(tables, "documents")))
