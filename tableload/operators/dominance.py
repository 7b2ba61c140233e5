"""Dominance counts without pairs and without one big group.

For each row of a group, :func:`count_dominating` counts the rows of the
same group whose ``x`` is greater and whose ``y`` is strictly smaller (for a
landing folder: later-named deliveries that arrived earlier).

A plain per-group sort would put a whole group in one task.  Instead:

1. Rows get their rank by ``x`` and by ``y`` within the group from one
   distributed sort (range partitioning) plus per-partition offsets, which
   are as many numbers as there are partitions.
2. The x-ranks are split dyadically: at level ``L`` a row on the lower half
   of its block asks how many rows of the upper half have a smaller y-rank.
   Every pair is counted once, at the highest bit where their x-ranks
   differ; there are ``log2(n)`` levels.
3. Each level's question is answered from y-rank buckets of fixed width:
   whole earlier buckets come from a running sum over per-bucket counts,
   and the query's own bucket from a running count over at most ``width``
   rows.  No window ever spans more than ``n / width`` or ``width`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableload.session import stable

# Rows that one partition of a distributed sort holds on average.
PARTITION_ROWS = 200_000


def global_rank(df: DataFrame, order: list[Column | str], partitions: int) -> DataFrame:
    """Adds ``_grank`` (0-based position in the global ``order``).

    The sort is range-partitioned; each partition numbers its own rows and
    adds the row counts of the partitions before it.  The partitioned rows are
    stored first: range limits are sampled, so a second evaluation could deal
    the rows differently and the counts would not fit.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = stable(df.repartitionByRange(partitions, *cols).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_lrn", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)) - 1
    )
    sizes = sorted(
        (r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, acc = [], 0
    for pid, n in sizes:
        offsets.append((pid, acc))
        acc += n
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    # One row per partition: a broadcast bounded by the partition count.
    return (
        local.join(F.broadcast(off), "_pid")
        .withColumn("_grank", F.col("_off") + F.col("_lrn"))
        .drop("_pid", "_lrn", "_off")
    )


def count_dominating(
    df: DataFrame,
    group_cols: list[str],
    x: str,
    y: str,
    partitions: int | None = None,
    width: int = 1024,
) -> DataFrame:
    """Adds ``n_dominating``: rows of the group with greater ``x`` and smaller ``y``.

    ``x`` must be unique within a group; ties in ``y`` are not counted.
    ``partitions`` defaults to one per ``PARTITION_ROWS`` rows.
    """
    base = stable(df.withColumn("_id", F.monotonically_increasing_id()))
    keys = base.select("_id", *group_cols, x, y)
    partitions = partitions or 1 + base.count() // PARTITION_ROWS
    # Rank by x within the group: global position minus the group's first.
    xr = global_rank(keys, [*group_cols, x], partitions)
    first = xr.groupBy(*group_cols).agg(F.min("_grank").alias("_g0"), F.count(F.lit(1)).alias("_n"))
    xr = xr.join(first, group_cols).withColumn("rx", F.col("_grank") - F.col("_g0")).drop("_grank", "_g0")
    # Rank by y: rows with equal y share the smallest position (strictness).
    yr = global_rank(xr, [*group_cols, y], partitions)
    yfirst = yr.groupBy(*group_cols).agg(F.min("_grank").alias("_h0"))
    ties = yr.groupBy(*group_cols, y).agg(F.min("_grank").alias("_ymin"))
    ranked = (
        yr.join(yfirst, group_cols)
        .join(ties, [*group_cols, y])
        .withColumn("ry", F.col("_ymin") - F.col("_h0"))
        .select("_id", *group_cols, "rx", "ry", "_n")
    )
    max_n = ranked.agg(F.max("_n")).first()[0] or 1
    levels = max(1, math.ceil(math.log2(max_n)) if max_n > 1 else 1)
    lv = ranked.withColumn("lvl", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    lv = (
        lv.withColumn("blk", F.expr("shiftright(rx, lvl + 1)"))
        .withColumn("upper", F.expr("shiftright(rx, lvl) % 2 = 1"))
        .withColumn("bkt", F.floor(F.col("ry") / width))
    )
    key = [*group_cols, "lvl", "blk"]
    points = lv.where("upper")
    queries = lv.where(~F.col("upper"))
    # Whole earlier y-buckets: a running sum over per-bucket point counts,
    # with each query bucket placed before the point bucket of equal rank.
    per_bucket = points.groupBy(*key, "bkt").agg(F.count(F.lit(1)).alias("c"))
    query_buckets = queries.select(*key, "bkt").distinct()
    far = (
        query_buckets.withColumn("c", F.lit(0).cast("bigint")).withColumn("ord", F.lit(0))
        .unionByName(per_bucket.withColumn("ord", F.lit(1)))
        .withColumn(
            "far",
            F.sum("c").over(
                Window.partitionBy(*key).orderBy("bkt", "ord").rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
        )
        .where(F.col("ord") == 0)
        .select(*key, "bkt", "far")
    )
    q = queries.join(far, [*key, "bkt"])
    # The query's own bucket: running count of points with a smaller y-rank.
    same = (
        queries.select("_id", *key, "bkt", "ry", F.lit(0).alias("is_pt"))
        .unionByName(points.select("_id", *key, "bkt", "ry", F.lit(1).alias("is_pt")))
        .withColumn(
            "near",
            F.sum("is_pt").over(
                Window.partitionBy(*key, "bkt").orderBy("ry", "is_pt").rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
        )
        .where(F.col("is_pt") == 0)
        .select("_id", "lvl", "near")
    )
    per_level = q.select("_id", "lvl", "far").join(same, ["_id", "lvl"], "left").select(
        "_id", (F.coalesce("far", F.lit(0)) + F.coalesce("near", F.lit(0))).alias("k")
    )
    counts = per_level.groupBy("_id").agg(F.sum("k").alias("n_dominating"))
    return (
        base.join(counts, "_id", "left")
        .withColumn("n_dominating", F.coalesce("n_dominating", F.lit(0)).cast("bigint"))
        .drop("_id")
    )
