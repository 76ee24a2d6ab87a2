"""Unicode-aware text functions that handle Cyrillic case and whitespace such as no-break spaces."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NEVER_MATCH_PATTERN = "(?!)"


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a case-insensitive Java regex that matches any of the literal phrases."""
    alternatives = [re.escape(phrase) for phrase in phrases]
    return f"(?iu:{'|'.join(alternatives)})" if alternatives else _NEVER_MATCH_PATTERN


def case_variants(word: str) -> list[str]:
    """Return every upper- and lowercase combination of a short word."""
    cases = (sorted({letter, letter.lower(), letter.upper()}) for letter in word)
    return ["".join(letters) for letters in product(*cases)]


def trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normalise_name(text: Column | str) -> Column:
    """Trim and uppercase a manually entered store name for comparison."""
    return F.upper(trim(text))


def contains_any(text: Column | str, phrases: Iterable[str]) -> Column:
    return F.rlike(text, F.lit(_build_phrase_pattern(phrases)))


def starts_with_any(text: Column | str, phrases: Iterable[str]) -> Column:
    return F.rlike(text, F.lit(rf"\A{_build_phrase_pattern(phrases)}"))


def equals_any(text: Column | str, phrases: Iterable[str]) -> Column:
    return F.rlike(text, F.lit(rf"\A{_build_phrase_pattern(phrases)}\z"))


def remove_phrases(text: Column | str, phrases: Iterable[str]) -> Column:
    """Remove the phrases and any whitespace preceding them, then trim the result."""
    return trim(
        F.regexp_replace(text, rf"(?U:\s*){_build_phrase_pattern(phrases)}", "")
    )
