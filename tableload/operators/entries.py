"""Landing entries per config, their readability and their row counts.

A config's entries are the listing rows whose path is ``src_path + '/' +
name``.  The join runs on the entry's parent folder, an equi-join against
the config table (one row per configured table), so Spark can broadcast the
config side under its size threshold and no listing row is compared with
more than its own folder.

An entry is readable when the per-file layout table has rows for its name
without a trailing '/'; its rows are the delivered rows tagged with that
name.  Row counts are aggregated per file *before* any join (partial
aggregation on the map side), so a delivery holding a third of all rows
costs one counter, not a third of a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.functions.names import strip_slash


def parent_folder(path: Column, name: Column) -> Column:
    """``path`` without the trailing ``'/' + name``, NULL if it does not end so."""
    suffix = F.concat(F.lit("/"), name)
    return F.when(
        path.endswith(suffix),
        F.expr("substring(path, 1, length(path) - length(name) - 1)"),
    )


def config_entries(configs: DataFrame, listing: DataFrame) -> DataFrame:
    """Listing rows of each config's folder, with ``config_id`` and ``src_table``.

    ``configs`` needs ``config_id``, ``src_table`` and ``src_path``.
    """
    lst = listing.select(
        "path",
        "name",
        "size",
        "modified_at",
        parent_folder(F.col("path"), F.col("name")).alias("folder"),
    )
    cfg = configs.select("config_id", "src_table", F.col("src_path").alias("folder"))
    return lst.join(cfg, "folder").drop("folder")


def readable_files(file_columns: DataFrame) -> DataFrame:
    """Distinct base names of files whose stored layout is known."""
    return file_columns.select("source_file").distinct().withColumn(
        "readable", F.lit(True)
    )


def with_readability(entries: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Adds ``source_file`` (name without '/') and boolean ``readable``."""
    e = entries.withColumn("source_file", strip_slash(F.col("name")))
    return e.join(readable_files(file_columns), "source_file", "left").withColumn(
        "readable", F.coalesce(F.col("readable"), F.lit(False))
    )


def rows_per_file(records: DataFrame) -> DataFrame:
    """``source_file, n_rows``: delivered rows per file, repeats counted."""
    return records.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))


def with_row_counts(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Adds ``n_rows`` (0 when the file has no rows) to entries with ``source_file``."""
    return entries.join(rows_per_file(records), "source_file", "left").withColumn(
        "n_rows", F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint"))
    )


def file_config_map(entries: DataFrame) -> DataFrame:
    """``source_file, config_id`` for every entry (one row per entry)."""
    return (
        entries.select(strip_slash(F.col("name")).alias("source_file"), "config_id")
        .distinct()
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
