"""Normalize product text so that strings differing only in case, accents or punctuation compare equal."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
)

# The highest code point that normalizes to an ASCII letter.
_LAST_NORMALIZED_LETTER = "\N{ANGSTROM SIGN}"


def _strip_accents(letter: str) -> str:
    decomposed = unicodedata.normalize("NFD", letter.lower())
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )


# Spark has no Unicode normalization, so uppercase and accented letters that normalize to a-z are mapped explicitly.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(ord(_LAST_NORMALIZED_LETTER) + 1))
    if (plain := _strip_accents(letter)) != letter
    and plain.isascii()
    and plain.isalpha()
}


def words(text: Column | str) -> Column:
    """Lowercase the text, strip accents and tokenize it into runs of a-z and 0-9, preserving order and duplicates."""
    normalized = translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regexp_extract_all(
        regexp_replace(normalized, r"\p{M}+", ""), lit("[a-z0-9]+"), 0
    )


def fold(text: Column | str) -> Column:
    """Normalize the text by joining its ``words`` with single spaces."""
    return array_join(words(text), " ")
