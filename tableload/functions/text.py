"""Space removal in three modes, all as built-in string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for the Unicode White_Space property: tab, line breaks,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE_REGEX = r"\p{IsWhite_Space}"

MODES = ("all", "trim", "whitespace")


def remove_spaces(col: Column | str, mode: str = "all") -> Column:
    """Clean spaces from a string column.

    * ``all``        -- delete every U+0020, nothing else.
    * ``trim``       -- strip U+0020 from both ends only.
    * ``whitespace`` -- delete every Unicode White_Space character.

    NULL stays NULL.  Each mode is idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    if mode == "all":
        return F.replace(c, F.lit(" "), F.lit(""))
    if mode == "trim":
        return F.btrim(c, F.lit(" "))
    if mode == "whitespace":
        return F.regexp_replace(c, WHITESPACE_REGEX + "+", "")
    raise ValueError(f"unknown remove_spaces mode {mode!r}; expected one of {MODES}")


def has_other_whitespace(col: Column | str) -> Column:
    """True when the value holds a White_Space character other than U+0020."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"[\p{IsWhite_Space}&&[^ ]]")
