"""Exact, interpolated percentiles per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group_cols: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """``group_cols..., n, <name>...``: linear-interpolation percentiles.

    The position is ``q * (n - 1)`` between the two neighbouring sorted values.
    NULL values are ignored.  Equal values are counted first, with partial
    aggregation, so a group costs as much memory as it has distinct values,
    however many rows it has.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return counted.groupBy(*group_cols).agg(
        F.sum("c").alias("n"), *[F.percentile("v", q, F.col("c")).alias(name) for name, q in quantiles.items()]
    )
