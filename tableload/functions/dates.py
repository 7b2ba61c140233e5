"""Strict date parsing: the whole value must match the pattern digit for digit.

Spark's datetime parser accepts some values a strict reading rejects (for
example ``1.2.2024`` for ``dd.MM.yyyy``), so each pattern is first turned into
an anchored regular expression with exact digit counts and literal
separators.  Only values that match it go to ``try_to_date``, which rejects
impossible calendar dates (30 February, month 13, year 0000) with NULL.
Both steps are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern letters that stand for a fixed number of ASCII digits.
_NUMERIC_LETTERS = set("yuMLdDHhKkmsSQ")
DEFAULT_TARGET_FORMAT = "yyyy-MM-dd"


def _tokens(pattern: str):
    """Split a datetime pattern into (kind, text) tokens."""
    i = 0
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "'":
            j = pattern.find("'", i + 1)
            if j == -1:
                raise ValueError(f"unterminated quote in date pattern {pattern!r}")
            text = pattern[i + 1 : j] or "'"
            yield "literal", text
            i = j + 1
        elif ch.isalpha():
            j = i
            while j < n and pattern[j] == ch:
                j += 1
            yield "field", pattern[i:j]
            i = j
        else:
            yield "literal", ch
            i += 1


def pattern_regex(pattern: str) -> str:
    """Anchored regex accepting exactly the digit layout of ``pattern``.

    ``yyyyMMdd`` becomes ``^[0-9]{4}[0-9]{2}[0-9]{2}$``.  Letters that are
    not numeric fields (month names, eras) are rejected: strictness cannot be
    promised for them.
    """
    if not pattern:
        raise ValueError("empty date pattern")
    parts = []
    for kind, text in _tokens(pattern):
        if kind == "literal":
            parts.append(re.escape(text))
        else:
            letter = text[0]
            if letter not in _NUMERIC_LETTERS:
                raise ValueError(
                    f"pattern letter {letter!r} in {pattern!r} is not a numeric field"
                )
            if letter in "ML" and len(text) >= 3:
                raise ValueError(f"month names ({text!r}) are not numeric fields")
            if letter == "Y":
                raise ValueError("week-based year 'Y' is not supported; use 'y'")
            parts.append(f"[0-9]{{{len(text)}}}")
    return "^" + "".join(parts) + "$"


def strict_date(col: Column | str, pattern: str) -> Column:
    """DateType column: the parsed date, or NULL unless ``col`` matches exactly.

    Non-string inputs are handled by the caller (dates pass through, numbers
    are cast to string first).
    """
    c = F.col(col) if isinstance(col, str) else col
    regex = pattern_regex(pattern)
    return F.when(c.rlike(regex), F.try_to_date(c, pattern))


def standardize_date(
    col: Column | str,
    src_format: str,
    target_format: str | None = None,
    data_type: str = "string",
) -> Column:
    """Rewrite a date column from ``src_format`` text to ``target_format`` text.

    A blank target means ``yyyy-MM-dd``.  Date and timestamp inputs skip the
    parse; integral inputs are read as their decimal text.  Values that do
    not parse become NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    target = target_format or DEFAULT_TARGET_FORMAT
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        parsed = F.to_date(c)
    else:
        text = c if data_type == "string" else c.cast("string")
        parsed = strict_date(text, src_format)
    return F.date_format(parsed, target)
