"""Upkeep of the ingestion log and of the tables that it describes.

* :func:`repair_log` rewrites a log whose keys hide loads from the high-water mark.
* :func:`undo_loads` takes back what a run loaded, for example a delivery of bad data.

Run either while no loader writes to the same log. Both can be stopped at any point and
run again.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.config import JobConfig
from tableload.errors import ColumnDropped, FormatUnavailable
from tableload.functions.names import strip_slash
from tableload.functions.text import remove_spaces
from tableload.plans.job import as_config, log_ref, target_ref
from tableload.plans.recovery import logged_entries
from tableload.plans.sinks import (
    TableRef,
    finish_replacement,
    partition_columns,
    replace_rows,
    table_exists,
    table_format,
    table_location,
    write_verified,
)
from tableload.session import stable
from tableload.sources.listing import list_folder


def base_name(path):
    """What follows the last '/' of a path; a folder keeps the '/' at its end."""
    return F.regexp_replace(path, r"(?s)^.*/(?=.)", "")


def names_no_file(path):
    return F.coalesce(remove_spaces(base_name(path), "whitespace") == "", F.lit(True))


def clean_log(log: DataFrame, file_rows: DataFrame, table_field: str = "table_name", file_field: str = "file_name") -> DataFrame:
    """One row per recorded load, under the keys that the mark looks for.

    Table names lose spaces at both ends and are upper-cased, paths become base names, and
    rows that name no file are left out. Rows of the same table, file and ``loaded_at`` are
    one load, with the greatest value of each other column. A missing ``row_count`` is taken
    from ``file_rows`` (``source_file, n_rows``, one row per known file); it stays NULL for
    other files.
    """
    keys = [table_field, file_field, "loaded_at"]
    named = log.where(~names_no_file(F.col(file_field))).withColumns(
        {table_field: F.upper(remove_spaces(table_field, "trim")), file_field: base_name(F.col(file_field))}
    )
    loads = named.groupBy(*keys).agg(*[F.max(c).alias(c) for c in log.columns if c not in keys])
    known = file_rows.select(F.col("source_file").alias("known_file"), F.col("n_rows").alias("known_rows"))
    return (
        loads.join(known, strip_slash(F.col(file_field)) == F.col("known_file"), "left")
        .withColumn("row_count", F.coalesce("row_count", "known_rows"))
        .select(*log.columns)
    )


def repair_log(spark: SparkSession, config: JobConfig | dict | str, file_rows: DataFrame, quarantine: TableRef) -> None:
    """Replace a job's ingestion log by its :func:`clean_log`, in one step.

    Rows that name no file go to the ``quarantine`` table with their old values and, in
    ``log_version``, the place of the log they were in. A repair that was stopped before the
    log was replaced finds the same version again and doesn't add its rows twice.
    """
    cfg = as_config(config)
    ref = log_ref(cfg)
    log, version = spark.table(ref.name), table_location(spark, ref)
    bad = log.where(names_no_file(F.col(cfg.log_file_field))).withColumn("log_version", F.lit(version))
    if not table_exists(spark, quarantine):
        spark.createDataFrame([], bad.schema).write.format("parquet").saveAsTable(quarantine.name)
    earlier = spark.table(quarantine.name).where(F.col("log_version") != version)
    replace_rows(earlier.unionByName(bad, allowMissingColumns=True), quarantine)
    replace_rows(clean_log(log, file_rows, cfg.log_table_field, cfg.log_file_field), ref)


def latest_loads(runs: DataFrame, log: DataFrame) -> DataFrame:
    """``config_id, run_id``: each config's last started run that the log has rows of."""
    newest = Window.partitionBy("config_id").orderBy(F.desc("started_at"), F.desc("run_id"))
    logged = runs.join(log.select("run_id").distinct(), "run_id", "left_semi")
    return logged.withColumn("place", F.row_number().over(newest)).where("place = 1").select("config_id", "run_id")


def _require_undoable(spark: SparkSession, target: TableRef) -> None:
    finish_replacement(spark, target)
    if not table_exists(spark, target):
        return
    if "source_file" not in spark.table(target.name).columns:
        raise ColumnDropped(f"{target.name} doesn't say which delivery its rows are from: no column source_file")
    if partition_columns(spark, target):
        raise FormatUnavailable(f"can't take loads back from {target.name}: it is partitioned")


def _remove_deliveries(spark: SparkSession, cfg: JobConfig, entries: DataFrame) -> None:
    target = target_ref(cfg)
    if entries.isEmpty() or not table_exists(spark, target):
        return
    rows = spark.table(target.name)
    gone = entries.select(strip_slash(F.col("name")).alias("source_file"))
    write_verified(
        spark, rows.join(gone, "source_file", "left_anti").select(*rows.columns), target, "overwrite", table_format(spark, target),
        external_location=cfg.tgt_location if cfg.tgt_table_type == "external" else None,
    )


def undo_loads(spark: SparkSession, loads: Iterable[tuple[JobConfig | dict | str, int]], at_once: int = 4) -> DataFrame:
    """Take back what runs loaded, given as pairs of a job and a ``run_id``.

    The deliveries of the job's folder that the run logged lose all their rows in the
    target, and all their rows in the log, also those of other runs. Loading them again
    restores both. Every target needs the column ``source_file`` and must not be
    partitioned; otherwise nothing is changed. Returns the deliveries taken back:
    ``target, run_id, name, path``.

    The log is changed last, so a stopped undo finds the same deliveries when it runs again.
    """
    jobs = [(as_config(config), run_id) for config, run_id in loads]
    for cfg, _ in jobs:
        _require_undoable(spark, target_ref(cfg))

    def loaded(job) -> DataFrame:
        cfg, run_id = job
        rows = spark.table(log_ref(cfg).name).where(F.col("run_id") == run_id)
        entries = logged_entries(list_folder(spark, cfg.src_path), rows.select(F.col(cfg.log_file_field).alias("file_name")))
        return stable(entries.select(F.lit(cfg.target_name).alias("target"), F.lit(run_id).cast("long").alias("run_id"), "name", "path"))

    with ThreadPoolExecutor(at_once) as pool:
        found = list(pool.map(loaded, jobs))
        list(pool.map(lambda job, entries: _remove_deliveries(spark, job[0], entries), jobs, found))
    for name, cfg in {log_ref(cfg).name: cfg for cfg, _ in jobs}.items():
        undone = reduce(DataFrame.unionByName, [e for (c, _), e in zip(jobs, found, strict=True) if log_ref(c).name == name])
        names = undone.select(F.explode(F.array("name", "path")).alias(cfg.log_file_field)).distinct()
        log = spark.table(name)
        replace_rows(log.join(names, cfg.log_file_field, "left_anti").select(*log.columns), log_ref(cfg))
    none = spark.createDataFrame([], "target string, run_id long, name string, path string")
    return reduce(DataFrame.unionByName, found, none)
