"""URL filter: host and path rules first, a learned verdict for the rest.

The learned part is a gradient-boosted tree ensemble on lexical features of the URL: lengths, depth, digit share,
character entropy, parameters, and how often URLs with the same last host label are blocked. It is trained on labelled
URLs where there are any, else on those that the rules decide. Everything is DataFrame functions and Spark's own learner.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.scratch import written
from grist.sources.tables import table_path

#: (verdict, host with path); a rule holds for the host and all its subdomains
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
#: the trees are fitted on at most about so many labelled URLs, taken by hash
TRAINING_ROWS = 20_000
#: about so many of each label are among them, or all that there are; a label drawn more densely weighs less for it
LEAST_OF_LABEL = 500
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "digit_share", "entropy", "parameters", "hyphens", "suffix_blocked")
#: how many URLs at the overall rate a suffix is given on top of its own
PRIOR_ROWS = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host_: Column, path_: Column, rules=RULES) -> Column:
    """The longest rule that fits, or NULL."""
    cases = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, slash, rest = rule.partition("/")
        fits = ((host_ == site) | host_.endswith("." + site)) & path_.startswith(slash + rest)
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _entropy(url: Column) -> Column:
    """Shannon entropy of the characters, in nats."""
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.array_distinct(F.split(url, ""))
    share = F.transform(chars, lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log(p)).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with every feature but the suffix's, and the suffix."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, char: F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    return urls.withColumns({
        "suffix": F.substring_index("host", ".", -1), "url_length": F.length(url), "host_length": F.length("host"),
        "path_length": F.length("path"), "depth": count(F.col("path"), "/"), "host_labels": count(F.col("host"), "."),
        "digit_share": digits / F.greatest(F.length(url), F.lit(1)), "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^?&#=]+=")), "hyphens": count(url, "-")})


def learned_verdicts(urls: DataFrame, training_rows: int = TRAINING_ROWS, trees: int = 10, depth: int = 4) -> DataFrame:
    """``urls`` (url, host, path, label) with the column ``learned``: allow or block for every row.

    ``label`` is 1.0 for blocked, 0.0 for allowed, NULL for unknown. Where all labels agree, so do all verdicts; with
    none at all everything is allowed.
    """
    rows = lexical_features(urls)
    totals = rows.agg(F.count("label"), F.avg("label")).first()
    known, rate = totals[0], totals[1] or 0.0
    if rate in (0.0, 1.0):
        return rows.withColumn("learned", F.lit("block" if rate else "allow"))
    by_suffix = (rows.where("label is not null").groupBy("suffix")
                 .agg(((F.sum("label") + PRIOR_ROWS * rate) / (F.count("*") + PRIOR_ROWS)).alias("suffix_blocked")))
    rows = rows.join(written(by_suffix, "url-suffixes"), "suffix", "left").fillna({"suffix_blocked": rate})
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    part = min(1.0, training_rows / known)
    place, blocked = F.pmod(F.xxhash64("url"), F.lit(1_000_000)), F.col("label") == 1
    first = rows.where("label is not null").agg(F.min(F.when(~blocked, place)), F.min(F.when(blocked, place))).first()
    parts = [min(1.0, max(part, LEAST_OF_LABEL / (known * share))) for share in (1 - rate, rate)]
    # the first place of a label is always drawn, so that no label is missing
    limits = [max(math.ceil(p * 1_000_000), least + 1) for p, least in zip(parts, first)]
    sample = rows.where("label is not null").where(place < F.when(blocked, limits[1]).otherwise(limits[0]))
    weight = F.when(blocked, part / parts[1]).otherwise(part / parts[0])
    sample = written(sample.select("features", "label", weight.alias("weight")), "url-training")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, maxBins=32, weightCol="weight").fit(sample)
    scored = model.transform(rows)
    return scored.withColumn("learned", F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow"))


def with_site(urls: DataFrame) -> DataFrame:
    """``urls`` (url) with the columns ``host`` and ``path``."""
    return urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})


def held_out_verdicts(labelled: DataFrame, share: float = 0.2, **options) -> DataFrame:
    """How the learned verdicts do on URLs kept out of training: (label, learned, urls), all as counts of rows.

    ``labelled`` has url and label (1 blocked, 0 allowed); rows without either are left out. About ``share`` of the URLs,
    by hash, are kept out, each with all its repeated rows.
    """
    rows = with_site(labelled.select("url", F.col("label").cast("double").alias("truth")).dropna())
    unseen = F.pmod(F.xxhash64("url", F.lit("held out")), F.lit(10_000)) < int(share * 10_000)
    rows = rows.withColumns({"unseen": unseen, "label": F.when(~unseen, F.col("truth"))})
    return learned_verdicts(rows, **options).where("unseen").groupBy(F.col("truth").alias("label"), "learned").agg(F.count("*").alias("urls"))


def url_verdicts(pages: DataFrame, rules=RULES, labelled: DataFrame | None = None, **options) -> DataFrame:
    """Allow or block for every page.

    ``pages`` has page_id and url; other columns are ignored. Returns (page_id, host, path, rule, verdict). Of the
    rules that fit, the longest decides; without one ``rule`` is NULL and the learned verdict holds. A URL that is NULL
    or has no ``://`` has an empty host and path and fits no rule. Repeated rows give repeated results. ``labelled`` (url,
    label: 1 blocked, 0 allowed) trains the learned verdict in place of the rules' own; ``held_out_verdicts`` tells how well.
    """
    rows = with_site(pages.select("page_id", F.col("url").cast("string").alias("url"))).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = [rule for verdict, rule in rules if verdict == "block"]
    rows = rows.withColumn("ruled", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("double")))
    if labelled is None:
        rows = learned_verdicts(rows.withColumn("label", F.col("ruled")), **options)
    else:
        known = with_site(labelled.select(F.col("url").cast("string").alias("url"), F.col("label").cast("double").alias("label")).dropna())
        both = rows.withColumn("is_page", F.lit(True)).unionByName(known, allowMissingColumns=True)
        rows = learned_verdicts(both, **options).where("is_page")
    verdict = F.when(F.col("ruled") == 1, "block").when(F.col("ruled") == 0, "allow").otherwise(F.col("learned"))
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def url_verdicts_from(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return url_verdicts(spark.read.parquet(table_path(tables, "pages")))
