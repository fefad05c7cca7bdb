"""Word splitting and number reading for free-text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole word made of an optional minus sign and ASCII digits.
INTEGER_WORD = r"\A-?[0-9]+\z"


def words(line: Column | str) -> Column:
    """Split at every single space (U+0020): adjacent spaces give empty words,
    tabs stay inside words, and an empty line is one empty word."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, " ", -1)


def integer_or_zero(word: Column | str) -> Column:
    """The 64-bit integer a word spells, else 0 (signs alone, decimals, spaces,
    non-ASCII digits and out-of-range values give 0)."""
    c = F.col(word) if isinstance(word, str) else word
    parsed = F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(c.rlike(INTEGER_WORD), parsed).otherwise(F.lit(0).cast("bigint"))


def normalized_name(name: Column | str) -> Column:
    """Lower case, outer white space removed, inner runs of white space as one space."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
