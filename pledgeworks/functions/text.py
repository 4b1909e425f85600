"""Unicode-aware text features of a name, as native regex expressions.

Java regex classes are used so that the work stays inside the JVM: ``\\p{Lu}``
and ``\\p{Ll}`` are the upper- and lower-case letter categories, and white
space is ``\\s`` together with every Unicode separator (``\\p{Z}``), which
covers tabs and the no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = r"\p{Lu}"
LOWER = r"\p{Ll}"
NON_SPACE = r"[^\s\p{Z}]"
WORD = r"[^\s\p{Z}]+"
# Anything that is not a letter, mark, decimal digit or connector punctuation.
SPECIAL = r"[^\p{L}\p{M}\p{Nd}\p{Pc}]"
PLAIN_RUN = r"[\p{L}\p{M}\p{Nd}\p{Pc}]+"
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_no_upper(c: Column | str) -> Column:
    """True when no character is an upper-case letter (digits-only names too)."""
    return ~_col(c).rlike(UPPER)


def has_no_lower(c: Column | str) -> Column:
    """True when no character is a lower-case letter."""
    return ~_col(c).rlike(LOWER)


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_col(c), F.lit(WORD)).cast("int")


def char_count(c: Column | str) -> Column:
    """Number of non-white-space code points."""
    return F.regexp_count(_col(c), F.lit(NON_SPACE)).cast("int")


def has_special(c: Column | str, pattern: str = SPECIAL) -> Column:
    """True when some character matches ``pattern`` (a space or an emoji does)."""
    return _col(c).rlike(pattern)


def name_words(c: Column | str) -> Column:
    """The runs without special characters that hold a letter or digit, in lower case; repeats stay.

    Lower case depends on a letter's place only for the Greek final sigma, which counts as any other sigma.
    """
    lower = F.translate(F.lower(_col(c)), "\u03c2", "\u03c3")
    return F.filter(F.regexp_extract_all(lower, F.lit(PLAIN_RUN), F.lit(0)), lambda w: w.rlike(LETTER_OR_DIGIT))


def name_features(c: Column | str) -> dict[str, Column]:
    """The five name features, keyed by their output column names."""
    return {
        "name_lcase": has_no_upper(c),
        "name_ucase": has_no_lower(c),
        "name_nb_word": word_count(c),
        "name_nb_char": char_count(c),
        "name_spec_char": has_special(c),
    }
