"""High-water marks: the greatest delivery name the ingestion log records.

The mark is a string compared by code points.  Only log rows whose table
name equals the upper-cased source table exactly count; NULL file names are
ignored; with no row, the mark defaults to ``<table lower-case>_2023-01-01T
01:01:01.1644818Z``.  Tables that share a name share a mark.

The log is reduced to one row per table name (partial aggregation) before
it meets the configs, so its size never reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.functions.names import default_mark, default_mark_text


def log_marks(log: DataFrame, table_field: str = "table_name", file_field: str = "file_name") -> DataFrame:
    """``log_key, logged_mark``: greatest non-null file name per table name."""
    return (
        log.where(F.col(file_field).isNotNull())
        .groupBy(F.col(table_field).alias("log_key"))
        .agg(F.max(file_field).alias("logged_mark"))
    )


def with_marks(configs: DataFrame, log: DataFrame) -> DataFrame:
    """Adds ``mark`` to configs with ``src_table``."""
    marks = log_marks(log)
    return (
        configs.withColumn("log_key", F.upper(F.col("src_table")))
        .join(marks, "log_key", "left")
        .withColumn("mark", F.coalesce(F.col("logged_mark"), default_mark(F.col("src_table"))))
        .drop("log_key", "logged_mark")
    )


def table_mark(
    spark: SparkSession,
    log_table: str,
    src_table: str,
    table_field: str = "table_name",
    file_field: str = "file_name",
    initial_mark: str | None = None,
) -> str:
    """The mark of one table, read from the log table with one small action.

    A missing log table counts as empty.  ``initial_mark`` replaces the
    default when the log holds nothing for the table.
    """
    fallback = initial_mark if initial_mark is not None else default_mark_text(src_table)
    if not spark.catalog.tableExists(log_table.replace("`", "")):
        return fallback
    row = (
        spark.table(log_table)
        .where(F.col(table_field) == F.lit(src_table.upper()))
        .agg(F.max(file_field).alias("m"))
        .first()
    )
    return row["m"] if row is not None and row["m"] is not None else fallback
