"""Benchmark items in texts, against a plain edit distance and against planted copies."""

from __future__ import annotations

import random

from llm_tables import documents

from grist.llm.decontamination import closest_end, find_items, without_items


def plain_closest(pattern, text):
    row = list(range(len(pattern) + 1))
    best = (row[-1], 0)
    for end, word in enumerate(text, 1):
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i] + 1, new[i - 1] + 1, row[i - 1] + (p != word)))
        row = new
        best = min(best, (row[-1], end))
    return best


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(1500):
        pattern, text = ([rng.randrange(4) for _ in range(rng.randint(low, 90))] for low in (1, 0))
        assert closest_end(pattern, text) == plain_closest(pattern, text)


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def changed(words, text, edits, rng):
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        rng.choice([lambda: out.insert(at, "new"), lambda: out.pop(at), lambda: out.__setitem__(at, "other")])()
    return out


def test_planted_items_are_found_with_their_place(spark, words):
    rng = random.Random(8)
    bench = [words(rng.choice([8, 20, 40, 90])) for _ in range(30)]
    texts, wanted = {}, set()
    for i in range(120):
        before, after = words(rng.randint(0, 200)), words(rng.randint(0, 200))
        inside = []
        if i % 2:
            item = rng.randrange(len(bench))
            k = min(int(0.15 * len(bench[item])), len(bench[item]) // 4 - 1)
            inside = changed(words, bench[item], rng.randint(0, k), rng)
            wanted.add((i, item))
        texts[i] = "É " + " ".join(before) + "\n" + ", ".join(inside).upper() + ". " + " ".join(after)
    for block in (20_000, 7):
        rows = find_items(documents(spark, texts), items(spark, [" ".join(b) for b in bench]), block=block).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == wanted
    exact = [r for r in rows if r.distance == 0]
    assert exact and all(texts[r.doc_id][r.start:r.end] == ", ".join(bench[r.item_id]).upper() for r in exact)


def test_cutting_out_and_odd_rows(spark, words):
    item = " ".join(words(12))
    texts = {1: f"Ü start {item} middle {item}. end", 2: item, 3: None, 4: "", 5: "nothing here"}
    bench = items(spark, [item, None, "", "too short", item])
    df = documents(spark, texts).withColumnRenamed("lang", "item_id")
    out = {r.doc_id: r for r in without_items(df, bench).collect()}
    assert {i: r.text for i, r in out.items()} == {1: "Ü start  middle . end", 2: "", 3: None, 4: "", 5: "nothing here"}
    assert out[1].n_chars == len(out[1].text) and without_items(df, bench).columns == df.columns
    assert len(find_items(df, bench).collect()) == 6
    assert find_items(documents(spark, []), bench).count() == find_items(df, items(spark, [])).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    bench = ["What is entropy?", "水的化学式是什么", "Who wrote Hamlet, and when?", "เมืองหลวงของไทย", "ok", "—?"]
    texts = {1: "A: what is\nentropy - a measure", 2: "请问，水的化学式，是什么？谢谢", 3: "who wrote hamlet and why", 4: "ถามว่าเมืองหลวงของไทยคือ", 5: "what is", 6: "entropy",
             7: "水的", 8: "book", 9: "𠀀ok水"}
    rows = find_items(documents(spark, texts), items(spark, bench)).collect()
    assert {(r.doc_id, r.item_id, texts[r.doc_id][r.start:r.end]) for r in rows} == {
        (1, 0, "what is\nentropy"), (2, 1, "水的化学式，是什么"), (4, 3, bench[3]), (9, 4, "ok")}
    one_changed = find_items(documents(spark, ["请问水的化学方程式是什么呢"]), items(spark, ["水的化学式是什么"])).collect()
    assert one_changed == []
    assert [r.distance for r in find_items(documents(spark, ["请问水的化学公式是什么呢"]), items(spark, ["水的化学式是什么"])).collect()] == [1]


def test_seven_words_may_differ_in_one(spark):
    item = "which river flows through the old city"
    texts = {1: f"x {item} y", 2: "which river flows past the old city", 3: "which river runs past the old city", 4: "river flows through the old city"}
    rows = find_items(documents(spark, texts), items(spark, [item])).collect()
    assert {(r.doc_id, r.distance) for r in rows} == {(1, 0), (2, 1), (4, 1)}


def test_single_words_are_reported_but_stay(spark):
    df = documents(spark, {1: "Paris in spring", 2: "who wrote the play hamlet"})
    bench = items(spark, ["Paris", "Who wrote the play Hamlet?"])
    assert {(r.doc_id, r.item_id) for r in find_items(df, bench).collect()} == {(1, 0), (2, 1)}
    assert {r.doc_id: r.text for r in without_items(df, bench).collect()} == {1: "Paris in spring", 2: ""}


def test_search_equals_comparing_every_item_with_every_text(spark):
    """Made-up texts of few words, so that many places are nearly alike."""
    rng = random.Random(12)
    draw = lambda n: [rng.choice("abcdefgh") * 2 for _ in range(n)]
    bench = [draw(rng.randint(5, 24)) for _ in range(25)]
    texts = [draw(rng.randint(0, 30)) + changed(None, rng.choice(bench), rng.randint(0, 4), rng) + draw(rng.randint(0, 30)) for _ in range(80)]
    rows = find_items(documents(spark, [" ".join(t) for t in texts]), items(spark, [" ".join(b) for b in bench])).collect()
    wanted = {(i, j) for i, t in enumerate(texts) for j, b in enumerate(bench) if plain_closest(b, t)[0] <= int(0.15 * len(b))}
    assert {(r.doc_id, r.item_id) for r in rows} == wanted
