"""Similarity join of strings by the Ratcliff-Obershelp ratio.

The ratio of a against b is 2M / (len(a) + len(b)), where M counts the characters in the
recursively found longest common blocks (``difflib.SequenceMatcher`` with no junk
heuristics). The matching blocks appear in the same order in both strings, so M is at most
the length of their longest common subsequence (LCS), and ``ratio >= cutoff`` needs

* a length ratio: the shorter string has at least cutoff/(2 - cutoff) of the longer's length;
* ``2·LCS >= cutoff·(len(a) + len(b))``.

M is also at most the number of characters that both have in common, in any order. So the sums of
differences between their character counts are at most ``(1 - cutoff)·(len(a) + len(b))``. These sums
are a distance: canonical strings lie in cells of similar counts, and a string only meets the cells that
its length and this distance allow. Random strings are about as far from every pivot, so cells are large: a
string is copied to few of them, and each task compares thousands of strings with thousands.

Within a task, blocks of strings are compared at once: first by their common characters, then by the LCS
(bit-parallel, by Allison-Dix / Hyyrö), and the common blocks of the pairs left are found for all pairs
together. A task emits matches only, never the pairs it rejects.
"""

from __future__ import annotations

import difflib
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grist.operators.cells import into_cells, meet, visits

_WORD = 64
_ONE = np.uint64(1)
#: characters are counted by their code modulo this; fewer counts only make the distances shorter
BAGS = 24
#: the same within a task, where more counts cost little
_FINE_BAGS = 64
#: strings of either side compared at once, and pairs whose common characters are followed at once
_A_ROWS, _B_ROWS, _PAIRS = 1024, 256, 8192


def ratio(a: str, b: str) -> float:
    """difflib's ratio of ``a`` against ``b`` with the automatic junk heuristic off."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def lcs_lengths(codes: np.ndarray, places: np.ndarray, ia: np.ndarray, ib: np.ndarray) -> np.ndarray:
    """LCS length of each pair (a[ia[k]], b[ib[k]]) for b strings of at most 64 characters.

    ``codes[i, a]`` is the code of character i of string a, and bit i of ``places[c, b]`` tells whether character i of
    string b has code c. Code 0 occurs in no b string; it also stands beyond the end of an a string.
    """
    missing = np.full(len(ia), ~np.uint64(0))
    flat, width = places.ravel(), places.shape[1]
    for row in codes:
        both = missing & flat[row[ia] * width + ib]
        missing = (missing + both) | (missing - both)
    return _WORD - np.bitwise_count(missing).astype(np.int64)


def _below(bit: np.ndarray) -> np.ndarray:
    """The bits below bit number ``bit``, of 0 to 64."""
    return np.where(bit >= _WORD, ~np.uint64(0), (_ONE << np.minimum(bit, _WORD - 1).astype(np.uint64)) - _ONE)


def matched_characters(places: np.ndarray, a_len: np.ndarray, b_len: np.ndarray) -> np.ndarray:
    """M of each pair: the characters in its longest common block and, in turn, in those left and right of it.

    Bit i of ``places[j, k]`` tells whether character j of a equals character i of b in pair k. All pieces that wait for
    their longest block are searched together.
    """
    total, none = np.zeros(len(a_len), np.int64), np.zeros(len(a_len), np.int64)
    pair, a_from, a_to, b_from, b_to = np.arange(len(a_len)), none, a_len, none, b_len
    while len(pair):
        at = a_from + np.arange((a_to - a_from).max())[:, None]
        here = places[np.minimum(at, len(places) - 1), pair] & (_below(b_to) & ~_below(b_from))
        here[at >= a_to] = 0
        live = np.flatnonzero(here.any(axis=0))
        here = ends = here[:, live]
        size, found = 0, [(none[:0],) * 4]
        while len(live):
            # bit i of ends[j]: a common block of ``size`` characters ends at character j of a's piece and i of b
            size += 1
            longer = np.zeros_like(ends)
            longer[1:] = (ends[:-1] << _ONE) & here[1:]
            on = longer.any(axis=0)
            last = ends[:, ~on]
            j = (last != 0).argmax(axis=0)
            first = last[j, np.arange(len(j))]
            i = np.bitwise_count((first & (~first + _ONE)) - _ONE).astype(np.int64)
            found.append((live[~on], np.full(len(j), size), j + 1, i + 1))
            ends, here, live = longer[:, on], here[:, on], live[on]
        of, sizes, a_end, b_end = map(np.concatenate, zip(*found))
        a_end += a_from[of]
        np.add.at(total, pair[of], sizes)
        left = pair[of], a_from[of], a_end - sizes, b_from[of], b_end - sizes
        right = pair[of], a_end, a_to[of], b_end, b_to[of]
        pieces = np.concatenate([left, right], axis=1)
        pair, a_from, a_to, b_from, b_to = pieces[:, (pieces[1] < pieces[2]) & (pieces[3] < pieces[4])]
    return total


def _points(strings: list) -> np.ndarray:
    return np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), "<u4")


def _lengths(strings: list) -> np.ndarray:
    return np.array([len(s) for s in strings], np.int64)


def character_counts(strings: list, bags: int = BAGS) -> np.ndarray:
    """How many characters of each string have each code modulo ``bags``."""
    row = np.repeat(np.arange(len(strings)), _lengths(strings))
    return np.bincount(row * bags + _points(strings) % bags, minlength=len(strings) * bags).reshape(-1, bags).astype(float)


def _by_character(strings: list, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, place, code) of all characters; codes count ``letters`` from 1, and 0 stands for all others."""
    n, points = _lengths(strings), _points(strings)
    row = np.repeat(np.arange(len(strings)), n)
    code = np.searchsorted(letters, points)
    known = np.append(letters, 0)[code] == points
    return row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n), np.where(known & (code < len(letters)), code + 1, 0)


def _bit_places(strings: list, letters: np.ndarray) -> np.ndarray:
    """Bit i of [c, b] tells whether character i of string b has code c."""
    row, place, code = _by_character(strings, letters)
    places = np.zeros((len(letters) + 1, len(strings)), np.uint64)
    np.bitwise_or.at(places, (code, row), _ONE << place.astype(np.uint64))
    return places


def _may_match(a: np.ndarray, b: np.ndarray, la: np.ndarray, lb: np.ndarray, cutoff: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs with enough characters in common, in any order, by their character counts."""
    common, least = np.zeros((2, len(a), len(b)), a.dtype)
    for x, y in zip(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)):
        if x.any() and y.any():
            common += np.minimum(x[:, None], y, out=least)
    lengths, at = np.unique(la, return_inverse=True)
    needed = np.ceil(cutoff * (lengths[:, None] + lb) / 2 - 1e-9).astype(a.dtype)
    return np.nonzero(common >= needed[at])


def match_block(a_strings: list, b_strings: list, cutoff: float) -> pd.DataFrame:
    """All (a, b, score) with a ratio >= cutoff between two lists of distinct strings."""
    found = [pd.DataFrame({"a": [], "b": [], "score": []}).astype({"a": object, "b": object})]
    if not a_strings or not b_strings:
        return found[0]
    # in order of length, so that blocks of too different lengths never meet
    a_strings, b_strings = sorted(a_strings, key=len), sorted(b_strings, key=len)
    a_names, b_names = np.array(a_strings, object), np.array(b_strings, object)
    la, lb = _lengths(a_strings), _lengths(b_strings)
    longest = max(la[-1], lb[-1])
    kind = np.min_scalar_type(int(longest))
    a_counts, b_counts = (character_counts(s, _FINE_BAGS).astype(kind) for s in (a_strings, b_strings))
    short = int(np.searchsorted(lb, _WORD, "right"))
    blocks = []
    for first in [*range(0, short, _B_ROWS), *range(short, len(lb), _B_ROWS)]:
        block = slice(first, min(first + _B_ROWS, short if first < short else len(lb)))
        letters = np.unique(_points(b_strings[block]))
        blocks.append((block, letters, _bit_places(b_strings[block], letters) if first < short else None))

    waiting = []

    def score() -> None:
        a, b, places = (np.concatenate(x, axis=-1) for x in zip(*waiting))
        waiting.clear()
        total = la[a] + lb[b]
        scores = np.where(total > 0, 2.0 * matched_characters(places, la[a], lb[b]) / np.maximum(total, 1), 1.0)
        good = scores >= cutoff
        found.append(pd.DataFrame({"a": a_names[a[good]], "b": b_names[b[good]], "score": scores[good]}))

    for start in range(0, len(la), _A_ROWS):
        part = slice(start, min(start + _A_ROWS, len(la)))
        for block, letters, places in blocks:
            least, most = max(la[start], lb[block.start]), min(la[part.stop - 1], lb[block.stop - 1])
            if 2 * most < cutoff * (least + most) - 1e-9:
                continue
            ia, ib = _may_match(a_counts[part], b_counts[block], la[part], lb[block], cutoff)
            if places is None:
                # the few long strings go straight to the exact scorer
                rows = [(a, b, r) for a, b in zip(a_names[part][ia], b_names[block][ib]) for r in [ratio(a, b)] if r >= cutoff]
                found.append(pd.DataFrame(rows, columns=["a", "b", "score"]))
                continue
            row, place, code = _by_character(a_strings[part], letters)
            codes = np.zeros((max(1, la[part.stop - 1]), part.stop - start), np.int64)
            codes[place, row] = code
            for i in range(0, len(ia), _PAIRS):
                a, b = ia[i:i + _PAIRS], ib[i:i + _PAIRS]
                near = 2 * lcs_lengths(codes[:la[start + a[-1]]], places, a, b) >= cutoff * (la[part][a] + lb[block][b]) - 1e-9
                a, b = a[near], b[near]
                waiting.append((a + start, b + block.start, places[codes[:, a], b]))
                if sum(len(w[0]) for w in waiting) >= _PAIRS:
                    score()
        if waiting:
            score()
    return pd.concat([f for f in found if len(f)] or found[:1], ignore_index=True)


def _counted(strings: DataFrame, column: str) -> DataFrame:
    """Distinct strings as id, with their character counts as x."""
    def count(batches):
        for pdf in batches:
            yield pdf.assign(x=list(character_counts(list(pdf["id"]))))

    distinct = strings.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("id")).distinct()
    return distinct.mapInPandas(count, "id string, x array<double>")


def possible_cells(cells, shortest: np.ndarray, longest: np.ndarray, cutoff: float):
    """Marks the cells that may hold a match: by the lengths in the cell, and by the distance from its pivot."""
    g = cutoff / (2 - cutoff)

    def needed(far: np.ndarray, queries: pd.DataFrame) -> np.ndarray:
        n = queries["id"].str.len().to_numpy()[:, None]
        most = np.minimum(longest, n / g)
        return (shortest <= n / g + 1e-9) & (longest >= g * n - 1e-9) & (far - cells.radius <= (1 - cutoff) * (n + most) + 1e-9)

    return needed


def similarity_join(dirty: DataFrame, dirty_col: str, canonical: DataFrame, canonical_col: str,
                    cutoff: float = 0.6, dirty_block: int = 8192, canonical_block: int = 8192) -> DataFrame:
    """(a, b, score) for every distinct dirty string a and canonical string b with
    ratio(a, b) >= cutoff. The ratio is asymmetric and always taken dirty first."""
    if not 0 < cutoff <= 1:
        raise ValueError("cutoff must be in (0, 1]")
    cells = into_cells(_counted(canonical, canonical_col), canonical_block, city_block=True)
    schema = "a string, b string, score double"
    if cells is None:
        return dirty.sparkSession.createDataFrame([], schema)
    shortest, longest = np.full(len(cells.sizes), np.inf), np.zeros(len(cells.sizes))
    for r in cells.rows.groupBy("cell").agg(F.min(F.length("id")).alias("least"), F.max(F.length("id")).alias("most")).collect():
        shortest[r.cell], longest[r.cell] = r.least, r.most

    def matches(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return match_block(list(left["id"]), list(right["id"]), cutoff)

    meeting = visits(_counted(dirty, dirty_col), cells, possible_cells(cells, shortest, longest, cutoff), "id string")
    return meet(meeting, replace(cells, rows=cells.rows.drop("x")), matches, schema, dirty_block)
