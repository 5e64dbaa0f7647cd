"""Rules on hand-made URLs, and the learned verdict on held-out ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from grist.llm.url_filter import held_out_verdicts, host, learned_verdicts, path, url_verdicts

PAGES = "page_id long, url string, html string, host string"


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "", "x") for i, u in enumerate(urls)], PAGES)


def test_rules(spark):
    cases = {
        "http://A.Com/x?y#z": ("a.com", "/x", "com/", "allow"), "https://com": ("com", "", None, None),
        "https://blog.example.com/en/1": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"), "x://b.net/es/?q=://c.com/": ("b.net", "/es/", "net/es/", "block"),
        "https://b.net/es": ("b.net", "/es", None, None), "b.com/en": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
        "://É.NET/fr/\n?": ("É.net", "/fr/\n", "net/fr/", "block"), "http://a.com?x=/": ("a.com", "", None, None)}
    rows = url_verdicts(pages(spark, list(cases) * 2)).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        *same, verdict = list(cases.values())[r.page_id % len(cases)]
        assert [r["host"], r["path"], r["rule"]] == same
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert url_verdicts(pages(spark, [])).count() == 0


def test_learned_verdicts_hold_on_unseen_urls(spark):
    rng = random.Random(6)
    name = lambda n: "".join(rng.choice("abcdefghijk") for _ in range(n))
    urls = [f"https://{name(6)}.com/{name(5)}/{name(4)}" if i % 2 else f"https://{name(4)}-{rng.randrange(10**6)}.com/{rng.randrange(10**9)}?a=1&b={i}"
            for i in range(1200)]
    df = pages(spark, urls).drop("host").withColumns({"host": host(F.col("url")), "path": path(F.col("url")), "bad": F.expr("double(page_id % 2 = 0)")})
    df = df.withColumn("label", F.when(F.col("page_id") < 900, F.col("bad")))
    unseen = learned_verdicts(df).where("label is null")
    assert unseen.where("(learned = 'block') = (bad = 1)").count() >= 0.95 * unseen.count()


def test_a_rare_label_is_learned(spark):
    urls = [f"https://a.org/{'1234567890' * 6}/{i}" if i % 250 == 0 else f"https://a.org/page/{i}" for i in range(2000)]
    df = pages(spark, urls).drop("host").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    df = df.withColumn("label", F.when(F.col("page_id") < 1500, F.expr("double(page_id % 250 = 0)")))
    unseen = learned_verdicts(df, training_rows=20).where("label is null")
    assert {r.page_id for r in unseen.where("learned = 'block'").collect()} == {1500, 1750}


def test_labelled_urls_train_the_verdict(spark):
    """Made-up labels that contradict the rules: numbered pages are wanted, others are not."""
    rng = random.Random(8)
    name = lambda: "".join(rng.choice("abcdefghijk") for _ in range(rng.randint(4, 9)))
    url = lambda i: f"https://{name()}.org/{rng.randrange(10 ** 8) if i % 2 else name()}"
    labelled = spark.createDataFrame([(url(i), 1 - i % 2) for i in range(1500)] + [(None, 1), ("https://a.org/x", None)], "url string, label int")
    counts = {(r.label, r.learned): r.urls for r in held_out_verdicts(labelled).collect()}
    right = counts.get((1.0, "block"), 0) + counts.get((0.0, "allow"), 0)
    assert 200 < sum(counts.values()) < 400 and right >= 0.95 * sum(counts.values())
    new = [url(i) for i in range(100)] + ["https://b.com/abc", "https://b.net/es/12345678"]
    verdicts = {r.page_id: r.verdict for r in url_verdicts(pages(spark, new), labelled=labelled).collect()}
    assert len(verdicts) == 102 and (verdicts[100], verdicts[101]) == ("allow", "block")
    assert sum(verdicts[i] == ("allow" if i % 2 else "block") for i in range(100)) >= 95
