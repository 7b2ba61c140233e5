"""Column expressions used by the transforms and reports (all JVM-side)."""

from tableload.functions.dates import pattern_regex, strict_date, standardize_date
from tableload.functions.text import remove_spaces, WHITESPACE_REGEX
from tableload.functions.names import (
    DEFAULT_MARK_SUFFIX,
    default_mark,
    strip_slash,
    stamp_regex,
)

__all__ = [
    "pattern_regex",
    "strict_date",
    "standardize_date",
    "remove_spaces",
    "WHITESPACE_REGEX",
    "DEFAULT_MARK_SUFFIX",
    "default_mark",
    "strip_slash",
    "stamp_regex",
]
