"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation and ASCII whitespace; Java's \p{Punct} and \s are ASCII-only by default.
WORD_BREAK = r"[\p{Punct}\s]+"
HOUR_IN_FILE_NAME = r"([0-9]{8}-[0-9]{2})"
RATING_OUT_OF_TEN = r"([0-9]+(\.[0-9]+)?)/10"


def nonempty(text: Column) -> Column:
    return F.when(text != "", text)


def file_hour(file_name: Column) -> Column:
    """``YYYYMMDD-HH``: the first such run in a page-count file name, whatever follows it."""
    return nonempty(F.regexp_extract(file_name, HOUR_IN_FILE_NAME, 1))


def extract_rating(text: Column) -> Column:
    """The leftmost ``N/10`` or ``N.M/10`` in the text, as a double; NULL when absent.

    Nothing is required after ``/10``, so ``5/100`` reads as 5.
    """
    return nonempty(F.regexp_extract(text, RATING_OUT_OF_TEN, 1)).try_cast("double")


def words(text: Column) -> Column:
    """Array of lower-cased words: split at runs of ASCII punctuation or whitespace, empties dropped.

    Each piece is lower-cased by itself, so a letter that depends on its place in the word is right.
    """
    return F.transform(F.filter(F.split(text, WORD_BREAK), lambda w: w != ""), lambda w: F.lower(w))


def strip_newlines(text: Column) -> Column:
    return F.regexp_replace(text, "\n", "")
