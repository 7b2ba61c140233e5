"""Rows of which a later delivery may bring a newer version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_versions(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Keep, for each value of ``keys``, only the rows of its greatest ``version``.

    Equal rows of that version are kept once.  Rows with a null among the keys have no
    other versions and all stay, repeats included.

    The newest version of each key comes from an aggregation of the keys alone.  Rows are
    then matched by key and version, so a key that fills many deliveries is never
    gathered in one task.
    """
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    newest = rows.where(known).groupBy(*keys).agg(F.max(version).alias(version))
    current = rows.where(known).join(newest, [*keys, version], "left_semi").distinct()
    return current.unionByName(rows.where(~known))
