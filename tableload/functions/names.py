"""Delivery names: the default mark and the naming pattern of deliveries.

A delivery is named ``<table lower-case>_<ISO-8601 UTC time>Z`` plus an
extension, so for well-named files name order is time order.  The mark is a
string and is compared by characters (code points), never as a time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of the mark used when the ingestion log holds nothing for a table;
# it makes a first run skip every delivery stamped before 2023.
DEFAULT_MARK_SUFFIX = "_2023-01-01T01:01:01.1644818Z"

# The time part of a conforming delivery name, after "<table>_": seconds
# precision with colons, an optional 1-9 digit fraction, 'Z', then nothing,
# a folder slash, or an extension of ASCII letters.
STAMP_REGEX = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.([0-9]{1,9}))?Z(/|\.[A-Za-z]+)?$"
)


def stamp_regex() -> str:
    return STAMP_REGEX


def default_mark(src_table: Column | str) -> Column:
    """Default high-water mark for a table name column."""
    c = F.col(src_table) if isinstance(src_table, str) else src_table
    return F.concat(F.lower(c), F.lit(DEFAULT_MARK_SUFFIX))


def default_mark_text(src_table: str) -> str:
    return src_table.lower() + DEFAULT_MARK_SUFFIX


def strip_slash(col: Column | str) -> Column:
    """Entry name without one trailing '/', the base name a folder's files share."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "/$", "")


def name_rest(name: Column, src_table: Column) -> Column:
    """Part of ``name`` after ``lower(src_table) + '_'``, or NULL if absent."""
    prefix = F.concat(F.lower(src_table), F.lit("_"))
    return F.when(
        name.startswith(prefix), F.substring(name, F.length(prefix) + 1, 1 << 30)
    )


def is_conforming(name: Column, src_table: Column) -> Column:
    """True when ``name`` follows the delivery naming of ``src_table``."""
    rest = name_rest(name, src_table)
    return F.coalesce(rest.rlike(STAMP_REGEX), F.lit(False))


def stamp_seconds(name: Column, src_table: Column) -> Column:
    """Epoch seconds (double, fraction kept) of the time in a conforming name."""
    rest = name_rest(name, src_table)
    whole = F.regexp_extract(rest, STAMP_REGEX, 1)
    frac = F.regexp_extract(rest, STAMP_REGEX, 3)
    ts = F.try_to_timestamp(
        F.concat(whole, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")
    )
    frac_value = F.when(frac == "", F.lit(0.0)).otherwise(
        F.concat(F.lit("0."), frac).cast("double")
    )
    return F.when(
        F.coalesce(rest.rlike(STAMP_REGEX), F.lit(False)),
        F.unix_seconds(ts).cast("double") + frac_value,
    )
