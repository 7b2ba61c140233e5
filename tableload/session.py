"""Session settings the loader and reports are designed for.

Spark sessions belong to the caller; these are the settings to give them.
Adaptive execution re-plans joins from measured sizes (a broadcast only
below its threshold) and splits partitions made hot by one large delivery;
the shuffle and file-split sizes keep each task's share of a large table
within executor memory.
"""

from __future__ import annotations

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended(builder, overrides: dict | None = None):
    """Return ``builder`` with the recommended settings (and ``overrides``)."""
    for k, v in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        builder = builder.config(k, v)
    return builder


def checkpoint_dir(spark) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def stable(df):
    """``df`` with its lineage cut, so a lost executor cannot re-derive it.

    With a checkpoint folder configured the rows are written there
    (``checkpoint``); without one they are cached and materialised, which
    survives everything but the loss of the executors holding them.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.persist()
    cached.count()
    return cached
