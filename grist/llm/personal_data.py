"""Personal data in texts, also where it is disguised, with exact source positions.

Plain identifiers are found in the text as it stands. A text that may hold disguises is then passed through
transducers, each of which rewrites a run of source characters and remembers where it came from: look-alike letters
and full-width forms become ASCII, invisible characters go, spelled digits become digits, and "(at)" and "dot" become
signs. The same finders run on the rewritten text, and their spans are mapped back to the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")

#: everything up to the last character that can't stand before the sign of an address
BEFORE_ADDRESS = re.compile(r".*[^A-Za-z0-9._%+-]", re.DOTALL)
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]").search

#: letters and digits of other scripts that look like the ASCII character below them
LOOK_ALIKE = str.maketrans("АВЕКМНОРСТХаеорсухіјѕԁӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧον‐‑‒–−．。·",
                           "ABEKMHOPCTXaeopcyxijsdlABEZHIKMNOPTYXov-----...")
INVISIBLE = "­​‌‍⁠﻿"
SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT_WORD = "|".join(SPELLED)
DIGIT_RUN = re.compile(rf"(?<![^\W\d_])(?:{_DIGIT_WORD})(?:[ -]?(?:{_DIGIT_WORD}|dot|[0-9.])){{3,}}\b", re.IGNORECASE)
DIGIT_PART = re.compile(rf"[ -]?({_DIGIT_WORD})| ?(dot) ?", re.IGNORECASE)
BRACKETED = re.compile(r"\s?[\[({<]\s?(at|dot)\s?[\])}>]\s?", re.IGNORECASE)
SPOKEN = re.compile(r"(?<=[A-Za-z0-9]) (at) (?=[A-Za-z0-9-]+(?: dot [A-Za-z0-9-]+)+)|(?<=[A-Za-z0-9]) (dot) (?=[A-Za-z0-9])", re.IGNORECASE)
MAYBE_SIGNS = re.compile(r"[\[({<]\s?(?:at|dot)\s?[\])}>]| dot ", re.IGNORECASE).search
SIGN = {"at": "@", "dot": "."}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: each @ with the run before it and the domain behind it."""
    end, at = 0, text.find("@")
    while at >= 0:
        # the run before the sign is looked at piece by piece, so its length costs once
        start, reach = at, 64
        while start > end:
            low = max(end, at - reach)
            other = BEFORE_ADDRESS.match(text, low, at)
            start = other.end() if other else low
            if other:
                break
            reach *= 4
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the identifiers written plainly; ``kind`` counts KINDS."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT(text):
        found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


@lru_cache(maxsize=65536)
def _ascii_form(char: str) -> str:
    """The ASCII character that ``char`` is a form of or looks like, nothing if it is invisible, else itself."""
    if char in INVISIBLE:
        return ""
    plain = unicodedata.normalize("NFKC", char) if ord(char) >= 0x2000 else char
    plain = plain.translate(LOOK_ALIKE)
    return plain if len(plain) == 1 and plain.isascii() else char


@lru_cache(maxsize=65536)
def _is_disguise(char: str) -> bool:
    return _ascii_form(char) != char


class Rewritten:
    """A text with, for each of its characters, the source characters that it stands for."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Puts a string in place of each (start, end), in order; its characters share the whole source run."""
        parts, start, end, at = [], [], [], 0
        for a, b, new in edits:
            parts += self.text[at:a], new
            start += self.start[at:a]
            end += self.end[at:a]
            if a < b:
                start += [self.start[a]] * len(new)
                end += [self.end[b - 1]] * len(new)
            at = b
        self.start, self.end = [*start, *self.start[at:]], [*end, *self.end[at:]]
        self.text = "".join(parts) + self.text[at:]


def _digit_run(run: re.Match) -> str:
    return DIGIT_PART.sub(lambda m: SPELLED[m[1].lower()] if m[1] else ".", run[0])


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that only the rewritten text shows, in source positions; none lies within a plain span of its kind.

    One may reach beyond a plain span, which then is a fragment of the identifier.
    """
    odd = [] if text.isascii() else [c for c in set(text) if c > "\x7f" and _is_disguise(c)]
    if not odd and not MAYBE_SIGNS(text) and not DIGIT_RUN.search(text):
        return []
    out = Rewritten(text)
    if odd:
        out.replace([(m.start(), m.end(), _ascii_form(m[0])) for m in re.finditer("[" + re.escape("".join(odd)) + "]", text)])
    for pattern, new in ((DIGIT_RUN, _digit_run), (BRACKETED, lambda m: SIGN[m[1].lower()]),
                         (SPOKEN, lambda m: SIGN[(m[1] or m[2]).lower()])):
        edits = [(m.start(), m.end(), new(m)) for m in pattern.finditer(out.text)]
        if edits:
            out.replace(edits)
    # plain spans of one kind don't overlap, so only the last one that starts in time can hold another
    starts, ends = ([[span[i] for span in plain if span[1] == kind] for kind in range(len(KINDS))] for i in (0, 2))

    def held(start: int, kind: int, end: int) -> bool:
        at = bisect_right(starts[kind], start) - 1
        return at >= 0 and end <= ends[kind][at]

    spans = [(out.start[a], kind, out.end[b - 1]) for a, kind, b in plain_spans(out.text)]
    return [s for s in spans if not held(*s)]


def all_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(plain spans, plain and disguised spans), each sorted by start and kind."""
    plain = plain_spans(text)
    more = disguised_spans(text, plain)
    return plain, sorted(plain + more) if more else plain


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and positions of e-mail addresses, IPv4 addresses, card numbers and phone numbers.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) per row of ``documents``: the number of
    spans of each kind; a digest of the plain ones; and all, as ``kind:start:end`` in code points with the end
    exclusive, by start and then kind. A plain span that is a fragment of a disguised one is listed besides it. NULL counts as empty: no spans. Rows are handled alone, so repeated rows
    give repeated results and an empty table an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, joined = [[] for _ in KINDS], [], []
            for value in batch.column(1):
                plain, spans = all_spans(value.as_py() or "")
                for kind, column in enumerate(counts):
                    column.append(sum(k == kind for _, k, _ in spans))
                digests.append(hashlib.sha256(_joined(plain).encode()).hexdigest())
                joined.append(_joined(spans))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
                                              pa.array(digests, pa.string()), pa.array(joined, pa.string())],
                                             names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str) -> str:
    """The text with each identifier replaced by its kind in angle brackets; overlapping ones, together, by the first's."""
    out, at = [], 0
    for a, kind, b in all_spans(text)[1]:
        if a >= at:
            out += text[at:a], f"<{KINDS[kind]}>"
        at = max(at, b)
    return "".join(out) + text[at:]


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every identifier in ``text`` masked, and ``n_chars``, if there, counted anew.

    NULL stays NULL, an empty text empty, and other columns as they are. Rows are handled alone, repeated ones alike.
    """
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if (t := v.as_py()) is None else masked(t) for v in batch.column(at)], batch.column(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    out = documents.mapInArrow(run, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else out


def find_personal_data_from(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(table_path(tables, "documents")))
