"""Counts over whole texts that quality rules judge: words, characters, symbols, repeated lines and windows."""

from __future__ import annotations

import numpy as np

from grist.llm.textblocks import IN_WORD, mix, word_bounds, word_hashes

SYMBOLS = b"#*$%&|<>"
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")

_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "symbol": SYMBOLS, "upper": bytes(range(65, 91)), "mark": b".,;:!?"}.items()}
_STARTS_CHAR = IN_WORD & (np.arange(256) & 0xC0 != 0x80)
_TEXT_FACTOR = np.uint64(0x9FB21C651E98DF25)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return any_, later


def text_figures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The FIGURES of each text of a block.

    Words are runs of characters other than ASCII white space. A repeated line holds a word and equals an earlier
    line; repeated words lie in a window of three words that the text holds twice or more, the first included.
    """
    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][at])

    starts, ends = word_bounds(data, offsets)
    words = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(words)) * _TEXT_FACTOR
    hashes = word_hashes(data, starts, ends, lower=False)
    three = hashes[:-2] + hashes[1:-1] * np.uint64(3) + hashes[2:] * np.uint64(0x100000001B3)
    inside = np.flatnonzero(text_of[:-2] == text_of[2:])
    twice, _ = _repeated(mix(three[inside] + text_of[inside]))
    covered = np.zeros(len(starts), bool)
    for i in range(3):
        covered[inside[twice] + i] = True

    breaks = np.unique(np.r_[offsets[:-1], np.flatnonzero(data == 10) + 1])
    breaks = breaks[breaks < len(data)]
    stops = np.r_[breaks[1:], len(data)]
    stops = stops - (data[stops - 1] == 10)
    first = np.searchsorted(starts, breaks)
    worded = (first < len(starts)) & (np.r_[starts, len(data)][first] < stops)
    breaks, stops = breaks[worded], stops[worded]
    lines = np.searchsorted(breaks, offsets)
    line_text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(lines)) * _TEXT_FACTOR
    _, again = _repeated(mix(word_hashes(data, breaks, stops, lower=False) + line_text))
    return {"n_words": np.diff(words), "word_chars": per_text(_STARTS_CHAR[data], offsets),
            "n_symbols": per_text(_IS["symbol"][data], offsets), "n_dup_lines": per_text(again, lines),
            "n_repeat_words": per_text(covered, words), "n_upper": per_text(_IS["upper"][data], offsets),
            "n_marks": per_text(_IS["mark"][data], offsets)}
