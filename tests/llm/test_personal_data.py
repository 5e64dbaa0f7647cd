"""Plain identifiers against the patterns applied directly, and disguises against known positions.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from llm_tables import documents

from grist.llm.personal_data import all_spans, find_personal_data, luhn, mask_personal_data, masked, plain_spans


def direct(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= len(d := re.sub(r"\D", "", m[0])) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(found)


def test_plain_spans_equal_the_patterns():
    rng = random.Random(3)
    bits = ["a", "b.c", "@", "@", ".", "1", "0", "25", "10.1.2.3", "300", "4111 1111 1111 1111", "4111111111111111", "-", " ", " ", "+1 (555) 010-7788",
            "é", "+", "(", ")", "x@y.z", "\n", "0042", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 25)))
        assert plain_spans(text) == direct(text), text


@pytest.mark.parametrize("text, kind, span", [
    ("write to jane.roe [at] example [dot] com now", 0, "jane.roe [at] example [dot] com"),
    ("write to jane at example dot com now", 0, "jane at example dot com"),
    ("é jаne@exаmple.cоm.", 0, "jаne@exаmple.cоm"),
    ("mail ｊａｎｅ＠example．com!", 0, "ｊａｎｅ＠example．com"),
    ("ja​ne@exam​ple.com", 0, "ja​ne@exam​ple.com"),
    ("call +1 five five five zero one zero seven seven eight eight ok", 3, "+1 five five five zero one zero seven seven eight eight"),
    ("card four one one one 1111 1111 1111.", 2, "four one one one 1111 1111 1111"),
    ("to ivan.petrоv@example.com now", 0, "ivan.petrоv@example.com"),
    ("call +1fivefivefivezeroonezerosevenseveneighteight ok", 3, "+1fivefivefivezeroonezerosevenseveneighteight"),
    ("call +1 five 5 five 0 one 0 seven 7 eight 8 ok", 3, "+1 five 5 five 0 one 0 seven 7 eight 8"),
    ("card fouroneoneone" + "one" * 12 + ".", 2, "fouroneoneone" + "one" * 12),
])
def test_disguises_map_back_to_the_source(text, kind, span):
    plain, spans = all_spans(text)
    assert (text.index(span), kind, text.index(span) + len(span)) in spans
    assert set(plain) <= set(spans)


def test_ordinary_words_stay():
    for text in ("look at the house, one two three go", "at one dot on the map", "meet at noon. On the dot (at) last"):
        assert all_spans(text) == ([], []), text


def test_long_runs_are_fast():
    for text in ("a" * 300_000, "a" * 300_000 + "@", "1" * 300_000, "1." * 100_000, "a@" * 100_000, "+1" + " " * 200_000):
        plain_spans(text)


def test_result_rows(spark):
    df = documents(spark, {1: "a@b.cc 10.0.0.1", 2: None, 3: "", 4: "bob (at) x (dot) org"}).withColumnRenamed("lang", "spans")
    rows = {r.doc_id: r for r in find_personal_data(df).collect()}
    assert (rows[1].n_email, rows[1].n_ip, rows[1].spans) == (1, 1, "email:0:6,ip:7:15")
    assert rows[1].base_sha256 == hashlib.sha256(b"email:0:6,ip:7:15").hexdigest()
    assert rows[2].base_sha256 == rows[3].base_sha256 == rows[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[4].spans == "email:0:20"
    assert find_personal_data(documents(spark, [])).count() == 0


def test_masking(spark):
    assert masked("to a@b.cc, +1 555 010 7788 or 10.0.0.1") == "to <email>, <phone> or <ip>"
    assert masked("to ivan.petrоv@example.com now") == "to <email> now"
    rows = {r.doc_id: r for r in mask_personal_data(documents(spark, {1: "a@b.cc!", 2: None})).collect()}
    assert (rows[1].text, rows[1].n_chars, rows[2].text) == ("<email>!", 8, None)


def test_very_long_texts_take_time_in_proportion():
    # made-up addresses; each of these texts would take minutes if its length counted twice
    runs = ("a" * 999 + "!" + "b" * 9_000) * 100 + "@x"
    many = "user@example.com " * 100_000 + "jane (at) example (dot) org"
    begin = time.process_time()
    assert all_spans("a" * 1_000_000 + " " + "b" * 100_000 + "@example.com")[0] == [(1_000_001, 0, 1_100_013)]
    assert all_spans(runs)[1] == []
    assert len(all_spans(many)[1]) == 100_001
    assert time.process_time() - begin < 30
