"""Whitespace and word functions that match Python's `str.strip` and `str.split` semantics.

Spark's `trim` only removes the plain space, and `\\s` in its regexes only matches ASCII whitespace.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace characters: Unicode White_Space and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Java regex character classes for the same set and its complement.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column) -> Column:
    """Return true unless the text is null, empty or whitespace-only. Never returns null."""
    return F.coalesce(F.ltrim(text, F.lit(WHITE_SPACE)) != "", F.lit(False))


def words(text: Column) -> Column:
    """Split text into an array of whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text. Returns null for null input."""
    # Extracting an empty capture group per match avoids copying each word.
    return F.array_size(F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+()"), 1)).cast(
        "long"
    )


def pieces(text: Column, max_words: int) -> Column:
    """Split text at word boundaries into pieces of at most `max_words` words.

    Whitespace is preserved, so concatenating the pieces restores the text. Blank text yields an
    empty array.
    """
    if max_words < 1:
        raise ValueError("max_words must be at least 1.")
    pattern = rf"\G{SPACE}*+(?:{NON_SPACE}++{SPACE}*+){{1,{max_words}}}+"
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def numbers(text: Column) -> Column:
    """Extract all ASCII digit sequences as an array of strings."""
    return F.regexp_extract_all(text, F.lit("[0-9]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that non-ASCII letters are never case-folded to ASCII."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
