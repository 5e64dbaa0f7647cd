"""Licence texts planted in made-up prose."""

from __future__ import annotations

import random

from llm_tables import documents

from grist.llm.license_scan import TEMPLATES, align, find_licenses, full_texts, places_of


def test_planted_licences(spark, words):
    rng = random.Random(3)
    texts, wanted = {}, {}
    for i in range(150):
        before, after = " ".join(words(rng.randint(0, 80))), " ".join(words(rng.randint(0, 80)))
        if i % 3:
            name = rng.choice(list(TEMPLATES))
            body = TEMPLATES[name].replace("\n", "\n * ")
            if i % 3 == 2 and len(body) > 200:
                part = body.split(" ")
                for _ in range(len(part) // 25):
                    part[rng.randrange(len(part))] = "changed"
                body = " ".join(part).upper()
            texts[i], wanted[i] = f"É {before}\n{body}\n{after}", (name, body)
        else:
            texts[i] = before + after
    found = {}
    for r in find_licenses(documents(spark, texts)).collect():
        found.setdefault(r.doc_id, {})[r["license"]] = r
    assert found.keys() == wanted.keys()
    for i, (name, body) in wanted.items():
        r = found[i][name]
        assert r.coverage >= 0.7
        if "changed" not in body.lower():
            assert r.coverage == 1 and texts[i][r.start:r.end] == body.rstrip(".")


def test_odd_rows(spark):
    notice = TEMPLATES["MIT-notice"]
    df = documents(spark, {1: None, 2: "", 3: notice + " " + notice, 4: "the MIT"}).withColumnRenamed("lang", "license")
    assert [(r.doc_id, r.start) for r in find_licenses(df.union(df)).collect()] == [(3, 0), (3, len(notice) + 1)] * 2
    assert find_licenses(documents(spark, [])).count() == 0


def test_versions_and_variants_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {}, version {}."
    cases = {gnu.format("General Public License", 2): "GPL-2.0-notice", gnu.format("General Public License", 3): "GPL-3.0-notice",
             gnu.format("Lesser General Public License", 3): "LGPL-3.0-notice", gnu.format("General Public License", 7): None,
             "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0-notice", "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0-notice",
             TEMPLATES["BSD-3-Clause"]: "BSD-3-Clause", TEMPLATES["BSD-2-Clause"]: "BSD-2-Clause"}
    found = [(r.doc_id, r["license"]) for r in find_licenses(documents(spark, list(cases))).collect()]
    assert sorted(found) == [(i, name) for i, name in enumerate(cases.values()) if name]


def plain_common(template, text, shift, band):
    """The longest common sequence by the usual table, pairs outside the band barred, and the first end that reaches it."""
    row, ends = [0] * (len(template) + 1), [0]
    for j, word in enumerate(text):
        new = [0]
        for i, t in enumerate(template):
            met = row[i] + 1 if t == word and abs(i + shift - j) <= band else 0
            new.append(max(met, row[i + 1], new[i]))
        row = new
        ends.append(row[-1])
    return ends[-1], ends.index(ends[-1])


def test_alignment_equals_the_plain_table():
    rng = random.Random(7)
    for _ in range(1500):
        template, text = ([rng.randrange(5) for _ in range(rng.randint(low, 70))] for low in (1, 0))
        shift, band = rng.randint(-10, 20), rng.randint(0, 12)
        matched, end = plain_common(template, text, shift, band)
        back = plain_common(template[::-1], text[:end][::-1], end - len(template) - shift, band)
        assert back[0] == matched
        assert align(places_of(template), places_of(template[::-1]), len(template), text, shift, band) == (matched, end - back[1], end)


def test_full_texts_are_told_apart(spark, words):
    rng = random.Random(9)
    texts, known = {}, full_texts()
    for i, (name, text) in enumerate(known.items()):
        part = text.split(" ")
        for _ in range(len(part) // 30):
            part[rng.randrange(len(part))] = "changed"
        texts[2 * i] = " ".join(words(50)) + "\n" + text + "\n" + " ".join(words(50))
        texts[2 * i + 1] = " ".join(part)
    found = {}
    for r in find_licenses(documents(spark, texts)).collect():
        if r["license"] in known:
            found.setdefault(r.doc_id, []).append((r["license"], r.coverage))
    assert {i: [name for name, _ in f] for i, f in found.items()} == {2 * i + k: [name] for i, name in enumerate(known) for k in (0, 1)}
    assert all(f[0][1] == 1 for i, f in found.items() if i % 2 == 0)
