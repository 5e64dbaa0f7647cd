"""The filter audit against a plain run of every order over every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
from llm_tables import DOCUMENTS, documents

from grist.llm.filter_audit import audit_filters, positional_popcounts


def failed(i, text, texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any(j < i and other == text for j, other in texts.items())}
    return {name for name, hit in tests.items() if hit}


def plain_report(rows, labels):
    """Runs each order filter by filter, document by document."""
    texts = {i: text or "" for i, text, *_ in rows}
    report, everywhere = {}, Counter()
    fails = {i: failed(i, texts[i], texts) for i in texts}
    for part in {source or "" for *_, source, _ in rows}:
        mine = [i for i, _, _, source, _ in rows if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                everywhere[part, name] += len(gone)
                report[part, order, step] = [
                    len(left), len(gone), sum(name in fails[i] for i in mine) - len(gone), sum(fails[i] == {name} for i in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    return {key: (*figures, everywhere[key[0], key[1][key[2] - 1]]) for key, figures in report.items()}


def test_report_equals_plain_run_of_all_orders(spark, words):
    rng = random.Random(5)
    common = words(12)

    def text():
        body = " ".join(rng.choices(words(80) if rng.random() < 0.6 else common, k=rng.choice([0, 3, 49, 50, 51, 90])))
        return rng.choice([body, body.upper(), body + " #", "É" + body + "\x0b\x1f|", body.replace(" ", "\n\t")])

    rows = [(i, text(), "en", rng.choice(["a", "b", None, ""]), 0) for i in range(90)]
    rows += [(100 + i, rows[rng.randrange(90)][1], "en", rng.choice(["a", "b"]), 0) for i in range(30)]
    rows += [(200, None, "en", "a", None), (201, "", None, "b", None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 3)}
    table = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    report = audit_filters(table, marks).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
           for r in report}
    assert len(report) == len(got) == 3 * 600
    assert got == plain_report(rows, labels)


def test_popcounts_equal_plain_sums():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 4, 1000, 12345):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_popcounts(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_empty_table_and_extra_columns(spark, words):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents(spark, []), labels).count() == 0
    table = documents(spark, [" ".join(words(60)), None])
    for name in ("part", "fails", "digest", "first", "good", "step"):
        table = table.selectExpr("*", f"'x' {name}")
    first = audit_filters(table, labels).where("filter_order = 'ABCDE'").orderBy("step").collect()
    assert [r.removed for r in first] == [1, 0, 0, 0, 0] and first[0].part == "web"
