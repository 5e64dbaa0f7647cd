"""Arrow text columns as byte blocks of bounded size, and 64-bit hashes of their words.

Operators that look at every word run on these blocks inside ``mapInArrow``: Spark cuts the table into
partitions and batches, and NumPy handles a few megabytes of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: an operator makes arrays of 8 bytes for each byte of a block, several at a time
BLOCK_BYTES = 1 << 19
WHITE_SPACE = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_FACTORS = (0x100000001B3, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93)

IN_WORD = np.ones(256, bool)
IN_WORD[list(WHITE_SPACE)] = False

#: letters and digits of ASCII, and all bytes of other characters
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


_EXACT, _LOWER = _byte_values(False), _byte_values(True)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n, modulo 2 ** 64; kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        row = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        row[0] = 1
        have = np.multiply.accumulate(row)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows of about ``size`` bytes; a longer text is a block of its own.

    Row ``first + i`` has ``bytes[offsets[i]:offsets[i + 1]]``; NULL counts as empty.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offs = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offs, offs[first] + size, "right")) - 1)
        yield first, data[offs[first]:offs[last]], offs[first:last + 1] - offs[first]
        first = last


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of ``column`` each; a row with more is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first, done = 0, 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(first, last - first)
        first, done = last, int(ends[last - 1])


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, by default all but white space; none crosses into the next text."""
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < len(data)]
    opens[first] = inside[first]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = inside[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


#: first and last characters of scripts that put no spaces between words, and of their punctuation
UNSPACED = np.array([(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FA), (0x30FC, 0x30FF), (0x31F0, 0x31FF),
                     (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)])
WIDE_MARKS = np.array([(0x3000, 0x3004), (0x3008, 0x303F), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)])


def _within(points: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ranges[:, 0], points, "right") - 1
    return (at >= 0) & (points <= ranges[at, 1])


def script_word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters and digits; in scripts without spaces each character is a word."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return word_bounds(data, offsets, ALPHANUMERIC)
    long = data[lead] >= 0xF0
    tail = [(data[np.minimum(lead + i, len(data) - 1)] & 0x3F).astype(np.int64) for i in (1, 2, 3)]
    points = np.where(long, (data[lead] & 7).astype(np.int64) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2],
                      (data[lead] & 15).astype(np.int64) << 12 | tail[0] << 6 | tail[1])
    alone, marks = _within(points, UNSPACED), lead[_within(points, WIDE_MARKS)]
    if len(marks):
        data = data.copy()
        for i in range(3):
            data[marks + i] = 0x20
    return word_bounds(data, np.unique(np.r_[offsets, lead[alone], (lead + 3 + long)[alone]]), ALPHANUMERIC)


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Sums from which ``range_hashes`` gets the hash of any stretch of ``data``; ``lower`` takes A to Z as a to z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _EXACT)[data] * powers(_BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per stretch of bytes, equal for equal stretches anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums) - 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words; ``lower`` ignores the case of A to Z."""
    return range_hashes(prefix_sums(data, lower), starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, by its first word; runs may cross from one text to the next."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i:i + n] * np.uint64(_SHINGLE_FACTORS[i % 5] + 2 * (i // 5))
    return mix(total)


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; a shorter text is one shingle, none has none."""
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def shingle_sets(batch: pa.RecordBatch, column: str = "text", size: int = 5) -> Iterator[np.ndarray]:
    """The shingle set of every row of a batch, in order, with A to Z taken as a to z."""
    for _, data, offsets in text_blocks(batch, column):
        starts, ends = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, lower=True)
        cuts = np.searchsorted(starts, offsets)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield shingle_hashes(words[a:b], size)
