"""Text helpers built from native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + _WS + r"+|" + _WS + r"+$"

# An ASCII decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space, including tabs, newlines and NBSP."""
    return F.regexp_replace(col, _STRIP, "")


def blank_to_null(col: Column) -> Column:
    """Strip white space and turn the empty string into null."""
    stripped = strip_ws(col)
    return F.when(stripped != "", stripped)


def regex_group(col: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match of ``pattern``, null when nothing matches."""
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def decimal_text_to_double(col: Column) -> Column:
    """Parse text that is exactly an ASCII decimal number; anything else is null."""
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def is_finite(col: Column) -> Column:
    return ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when ``col`` contains one of ``needles`` (plain substrings)."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | col.contains(needle)
    return cond
