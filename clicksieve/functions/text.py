"""Case- and accent-insensitive text comparison. Whitespace is significant.

Text is folded to a plain string instead of using an ICU collation: folded keys still support hash
aggregation and code generation, and nearly all input is ASCII, which only needs ``lower``.
"""

from __future__ import annotations

import operator
import re
import string
import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    replace,
    translate,
    when,
)

from clicksieve.schemas import NULL_LABEL

# The Unicode block of combining diacritical marks.
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

# Variants of a base letter that Unicode does not decompose.
_NON_DECOMPOSABLE_LETTERS = {"ø": "o", "đ": "d", "ħ": "h", "ł": "l", "ς": "σ"}


def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented lowercase Latin, Greek and Cyrillic letters, and their base letters in the same order."""
    mapping = dict(_NON_DECOMPOSABLE_LETTERS)
    for letter in map(chr, range(0x00C0, 0x2000)):
        base = unicodedata.normalize("NFD", letter).rstrip(_COMBINING_MARKS)
        if letter.islower() and len(base) == 1 and base != letter:
            mapping[letter] = mapping.get(base, base)
    return "".join(mapping), "".join(mapping.values())


_ACCENTED, _PLAIN = _build_accent_mapping()
_TRANSLATION = str.maketrans(_ACCENTED, _PLAIN, _COMBINING_MARKS)


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip accents to produce a key for comparison and grouping."""
    lowercased = lower(text)
    # Combining marks have no counterpart in the replacement string, so translate deletes them.
    unaccented = translate(
        replace(lowercased, lit("ß"), lit("ss")), _ACCENTED + _COMBINING_MARKS, _PLAIN
    )
    return when(_is_ascii(text), lowercased).otherwise(unaccented)


def fold_literal(text: str) -> str:
    """Apply the same folding as :func:`fold_case_and_accents` to a Python string."""
    return text.lower().replace("ß", "ss").translate(_TRANSLATION)


def _is_ascii(text: Column | str) -> Column:
    return length(text) == octet_length(text)


def is_one_of(text: str, accepted_values: Sequence[str]) -> Column:
    """Check whether the column matches an accepted value, ignoring case and accents; false for null."""
    folded_match = fold_case_and_accents(text).isin(
        [fold_literal(value) for value in accepted_values]
    )
    return _match_raw_or_folded(col(text).isin(list(accepted_values)), folded_match)


def starts_with_any(text: str, prefixes: Sequence[str]) -> Column:
    """Check whether the column starts with any of the literal prefixes, ignoring case and accents; false for null."""
    if not prefixes:
        return lit(False)
    alternatives = "|".join(re.escape(fold_literal(prefix)) for prefix in prefixes)
    raw_match = reduce(operator.or_, map(col(text).startswith, prefixes))
    return _match_raw_or_folded(
        raw_match, fold_case_and_accents(text).rlike(rf"\A(?:{alternatives})")
    )


def _match_raw_or_folded(raw_match: Column, folded_match: Column) -> Column:
    """Evaluate the folded match only if the raw match fails, since most values match without folding."""
    return when(raw_match, True).otherwise(coalesce(folded_match, lit(False)))


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Whitespace counts as content."""
    return coalesce(octet_length(text) > 0, lit(False))


def label(text: Column | str) -> Column:
    """Replace null with the placeholder label used in reports."""
    return coalesce(text, lit(NULL_LABEL))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(_is_ascii(text), lower(text)).otherwise(translated)
