"""Visible text of small pages with a known layout."""

from __future__ import annotations

import random
import time

import pytest

from grist.llm.html_text import extract_text, visible_text


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>One<p>Two <b>bold</b>\n text", "One\n\nTwo bold text"),
    ("<head><title>T</title><style>p{}</style></head><body>x<script>var t='</p>';</script>y", "xy"),
    ("<head><title>T</title><font><p>a</font>b", "a\n\nb"), ("<head> <meta charset=x><title>T</title> a<i>b</i>", "ab"), ("<head><link><a>a</a>", "a"),
    ("x <math><mi>a</mi><mo>+</mo><mi>b</mi></math> y", "x a+b y"), ("<svg><title>T</title><defs><text>d</text></defs><text>seen</text></svg>", "seen"),
    ("<svg><defs/><path d='M0'/><text>a</text><text>b</text></svg><p>c", "a\nb\n\nc"),
    ("<title>T</title><p>a", "a"), ("<div>a</div><div>b<br>c</div>d", "a\nb\nc\nd"),
    ("<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol></ul>e", "- a\n- b\n  3. c\n  4. d\n\ne"),
    ("<table><tr><th>name<th>n<tr><td>é<td>12<tr><td colspan=2>long cell<td>z</table>", "name       n\né          12\nlong cell      z"),
    ("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>", "a  b  c"),
    ("a<span hidden>b</span><i style='color:red; display : none'>c</i><!-- d --><noscript>e</noscript>f", "af"),
    ("<pre>a  b\n  c</pre><p> d  e ", "a  b\n  c\n\nd e"), ("<a title='x>y'>t</a> < 3 <!doctype html>", "t < 3"),
    ("<dl><dt>t<dd>d<dt>u</dl>", "t\n  d\nu"), ("x<!-- open", "x"), ("<script>never closed", ""), ("a</p></div></td>b", "ab"),
    ("<textarea>a <b>\n c</textarea>", "a <b>\n c"), ("<hr>a", "---\n\na"), ("<p>a</p>\n\n<p></p><p>b</p>", "a\n\nb"),
])
def test_layout(page, text):
    assert visible_text(page) == text


def test_any_markup_ends_soon():
    rng = random.Random(9)
    parts = ["<p", ">", "<table>", "<tr>", "<td>", "</table>", "'", '"', "=", "<li>", "<ul>", "</ul>", "x ", "<!--", "-->", "</p>", "<pre>", "&lt;", "<script>", "</td>", "<caption>"]
    for _ in range(3000):
        visible_text("".join(rng.choice(parts) for _ in range(rng.randint(0, 40))))
    start = time.time()
    for page in ("<b>" * 50_000, "<div>" * 50_000 + "x", "<a b='" * 20_000, "<" * 100_000, "<table><tr><td>" * 2000, "<ul><li>" * 2000, "<!--" * 50_000, "<a " + "=" * 50_000):
        visible_text(page)
    assert time.time() - start < 60


def test_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "<p>a", "x"), (2, "<p>a", "x")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(df).collect())) == [(1, ""), (2, "a"), (2, "a")]
    assert extract_text(df.limit(0)).count() == 0
