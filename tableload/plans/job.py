"""The loader: run one table's job from its config.

    validate config -> check database -> select entries (snapshot, latest,
    or above the mark) -> audit each file's layout -> one scan -> transforms
    -> drift check against the target -> staged, counted write -> publish
    -> reconcile counts -> append one log row per loaded file.

Only small things reach the driver: the mark, the names of the selected
entries, one schema per selected file, drift findings, per-file row counts
and totals.  Delivered rows move executor to storage in a single scan and a
single write, with no shuffle.

Incremental runs are safe to repeat after a crash between the write and
the log append when ``keep_source_file`` is on: files whose rows are already
in the target are logged without being written again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.config import JobConfig
from tableload.errors import (
    BadSourcePath,
    ColumnAdded,
    ColumnChanged,
    ColumnDropped,
    TableExists,
)
from tableload.operators.layouts import compare_schemas
from tableload.operators.joins import join_lookup
from tableload.operators.marks import table_mark
from tableload.operators.transforms import apply_transforms
from tableload.plans.sinks import (
    TableRef,
    add_file,
    count_reads,
    finish_replacement,
    partition_columns,
    reconcile,
    require_database,
    table_exists,
    write_verified,
)
from tableload.sources.listing import glob_escape, list_folder, loadable
from tableload.session import stable
from tableload.sources.footers import StoredLayout, distinct_layouts, stored_files
from tableload.sources.listing import qualified
from tableload.sources.scans import (
    SELF_DESCRIBING,
    entry_of_file,
    many_small_files,
    read_deliveries,
    read_source,
    with_origin,
)


@dataclass
class JobResult:
    """Summary of one run."""

    target: str
    read_mode: str
    files_loaded: int = 0
    rows_loaded: int = 0
    mark: str | None = None
    pre_load_cnt: int = 0
    post_load_cnt: int = 0
    difference: int = 0
    written: bool = False
    loaded_files: list[str] = field(default_factory=list)

    def as_row(self) -> dict:
        return {
            "target": self.target,
            "read_mode": self.read_mode,
            "files_loaded": self.files_loaded,
            "rows_loaded": self.rows_loaded,
            "mark": self.mark,
        }


def as_config(config: JobConfig | dict | str) -> JobConfig:
    if isinstance(config, JobConfig):
        return config
    if isinstance(config, dict):
        return JobConfig.from_dict(config)
    text = str(config)
    if text.lstrip().startswith("{"):
        return JobConfig.from_text(text)
    return JobConfig.from_path(text)


def target_ref(cfg: JobConfig) -> TableRef:
    return TableRef(cfg.tgt_catalog, cfg.tgt_schema, cfg.tgt_table)


def log_ref(cfg: JobConfig) -> TableRef:
    return TableRef(cfg.log_catalog, cfg.log_schema, cfg.log_table)


def raise_drift(findings: list[tuple], where: str) -> None:
    """Raise the error kind of the most severe finding, if any."""
    if not findings:
        return
    kinds = {f[1] for f in findings}
    text = f"{where}: " + "; ".join(f"{c} {k} ({s} -> {t})" for c, k, s, t in findings)
    if "added" in kinds:
        raise ColumnAdded(text, findings)
    if "dropped" in kinds:
        raise ColumnDropped(text, findings)
    raise ColumnChanged(text, findings)


def select_entries(
    spark: SparkSession,
    cfg: JobConfig,
    listing: DataFrame,
    mark: str | None,
    repair: bool = False,
) -> DataFrame:
    """Entries to load (``name, path, size``), as a DataFrame.

    Snapshot and latest modes fail on an empty folder, as one small action;
    nothing else is collected here.
    """
    name, size = F.col("name"), F.col("size")
    mode = cfg.read_mode
    ok = loadable(name, size)
    if mode in ("snapshot", "latest"):
        stats = listing.agg(F.count(F.lit(1)).alias("n"), F.max("path").alias("top")).first()
        if not stats["n"]:
            raise BadSourcePath(f"source path {cfg.src_path!r} is empty or missing")
        if mode == "snapshot":
            chosen = listing.where(ok)
        else:
            chosen = listing.where((F.col("path") == F.lit(stats["top"])) & ok)
    elif repair:
        below = listing.where(ok & (name <= F.lit(mark)))
        if not table_exists(spark, log_ref(cfg)):
            return below.select("name", "path", "size")
        logged = (
            spark.table(log_ref(cfg).name)
            .where(F.col(cfg.log_file_field).isNotNull())
            .select(F.col(cfg.log_file_field).alias("f"))
            .distinct()
        )
        chosen = below.join(logged, below["name"] == logged["f"], "left_anti").join(
            logged, below["path"] == logged["f"], "left_anti"
        )
    else:
        # A folder whose name was logged without its slash is logged, too.
        chosen = listing.where(ok & (name > F.lit(mark)) & (name != F.lit(f"{mark}/")))
    return chosen.select("name", "path", "size")


def audit_layouts(layouts: list[StoredLayout]) -> StoredLayout:
    """Compare each distinct layout of the batch with that of its first file, which is
    returned as the layout to read the batch with."""
    first = layouts[0]
    loose = {c for layout in layouts for c in layout.folder_columns}
    for layout in layouts[1:]:
        raise_drift(
            compare_schemas(layout.columns, first.columns, unordered=loose),
            f"file {layout.first_name} against {first.first_name}",
        )
    return first


def append_log(
    spark: SparkSession,
    cfg: JobConfig,
    counts: DataFrame,
    run_id: int | None = None,
) -> None:
    """Append one row per loaded file (``counts``: ``name, n``).

    Creates the log table when absent.  The rows are written as a
    DataFrame; they never pass through the driver.  They arrive as one file, so
    other jobs and processes may append to the same log at the same time.
    """
    now = dt.datetime.now(dt.timezone.utc)
    rows = counts.select(
        F.lit(cfg.log_key).alias(cfg.log_table_field),
        F.col("name").alias(cfg.log_file_field),
        F.col("n").cast("bigint").alias("row_count"),
        F.lit(now).cast("timestamp").alias("loaded_at"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )
    ref = log_ref(cfg)
    if not table_exists(spark, ref):
        spark.createDataFrame([], rows.schema).write.format("parquet").mode("ignore").saveAsTable(ref.name)
    add_file(rows, ref)


def _stripped(name: str) -> str:
    return name[:-1] if name.endswith("/") else name


def run_job(
    spark: SparkSession,
    config: JobConfig | dict | str,
    *,
    initial_mark: str | None = None,
    keep_source_file: bool = False,
    repair_skipped: bool = False,
    read_schema: T.StructType | str | None = None,
    run_id: int | None = None,
) -> JobResult:
    """Run one table's job; returns counts and the new mark.

    ``initial_mark`` replaces the default mark when the log holds nothing
    for the table.  ``repair_skipped`` loads entries at or below the mark
    that no log row names, without moving the mark.  ``read_schema`` fixes
    the reader schema (for sources without stored schemas).
    """
    cfg = as_config(config)
    target = target_ref(cfg)
    require_database(spark, target)
    finish_replacement(spark, target)
    existed = table_exists(spark, target)
    mode = cfg.save_mode
    result = JobResult(target=target.name, read_mode=cfg.read_mode)
    if mode in ("error", "errorifexists") and existed:
        raise TableExists(f"{target.name} exists and save mode is {mode}")
    if mode == "ignore" and existed:
        return result

    mark = None
    if cfg.read_mode == "incremental":
        mark = table_mark(
            spark,
            log_ref(cfg).name,
            cfg.src_table,
            cfg.log_table_field,
            cfg.log_file_field,
            initial_mark,
        )
    result.mark = mark
    # The run works from one listing of the folder, written to the session's
    # checkpoint folder: files arriving meanwhile, or a lost executor, cannot
    # change what this run selected.
    listing = stable(list_folder(spark, cfg.src_path))
    try:
        with many_small_files(spark):
            return _load(spark, cfg, target, existed, mark, listing, result,
                         keep_source_file, repair_skipped, read_schema, run_id)
    finally:
        listing.unpersist()


def _load(spark, cfg, target, existed, mark, listing, result,
          keep_source_file, repair_skipped, read_schema, run_id) -> JobResult:
    mode = cfg.save_mode
    selected = select_entries(spark, cfg, listing, mark, repair=repair_skipped)
    # A snapshot is one unit (the folder), written once whatever the mode.
    whole_folder = cfg.read_mode == "snapshot" and not keep_source_file
    stored = None
    if cfg.src_format in SELF_DESCRIBING or _has_header(cfg):
        stored = stored_files(spark, cfg.src_format, cfg.src_path, selected, cfg.read_options).persist()
    try:
        summary = selected.agg(F.count(F.lit(1)).alias("files"), F.max("name").alias("last")).first()
        if not summary["files"]:
            return result
        schema, in_folders = read_schema, []
        if stored is not None:
            layout = audit_layouts(distinct_layouts(spark, cfg.src_format, cfg.src_path, stored, cfg.read_options))
            in_folders = layout.folder_columns
            if schema is None and cfg.src_format in SELF_DESCRIBING:
                schema = layout.schema
            elif schema is None and existed:
                schema = _typed_like(layout.schema, spark.table(target.name).schema)
        elif schema is None and cfg.src_format == "json" and existed:
            schema = T.StructType(
                [f for f in spark.table(target.name).schema.fields if f.name != "source_file"]
            )

        # Most runs read the folder tree with a filter on each file's entry
        # name, which Spark applies while listing, so only the batch's files
        # are opened and no list of names passes through the driver.  Runs
        # whose batch is not a name range (repairs, restarts) read by name.
        by_name = repair_skipped or keep_source_file
        names = [r["name"] for r in selected.orderBy("name").collect()] if by_name else None
        entry = entry_of_file(qualified(spark, cfg.src_path.rstrip("/")))
        if whole_folder:
            wanted = None
        elif mode == "overwrite" and not cfg.overwrite_schema or cfg.read_mode == "latest":
            # Each delivery of an overwrite replaces the one before: only the
            # greatest name survives, so only that one is read.  With
            # overwriteSchema the batch as a whole replaces the table.
            wanted = entry == F.lit(summary["last"])
        else:
            wanted = (entry > F.lit(mark)) & (entry <= F.lit(summary["last"]))
        # The name limits only prune. What is read is what was selected: files
        # that arrive meanwhile wait for the next run.
        batch_names = selected.select(F.regexp_replace("name", "/$", "").alias("source_file"))
        to_write = names
        if keep_source_file and existed:
            batch = selected.select(F.regexp_replace("name", "/$", "").alias("source_file"))
            present = (
                spark.table(target.name)
                .select("source_file")
                .join(batch, "source_file", "left_semi")
                .distinct()
                .collect()
            )
            landed = {r["source_file"] for r in present}
            to_write = [n for n in names if _stripped(n) not in landed]
        if by_name and mode == "overwrite" and not cfg.overwrite_schema and to_write:
            to_write = [max(to_write)]

        def batch_frame(paths):
            if paths is not None:
                return read_deliveries(
                    spark, cfg.src_format, cfg.src_path, paths, cfg.read_options, schema, in_folders
                )
            df = read_folder(spark, cfg.src_format, cfg.src_path, cfg.read_options, schema, in_folders)
            return join_lookup(df if wanted is None else df.where(wanted), batch_names, "source_file", "left_semi")

        if stored is not None and not stored.where("num_rows is null").limit(1).count():
            counts = stored.groupBy("name").agg(F.sum("num_rows").alias("n"))
        else:
            scanned = batch_frame(names)
            per_file = scanned.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
            counts = (
                selected.select("name", F.regexp_replace("name", "/$", "").alias("source_file"))
                .join(per_file, "source_file", "left")
                .select("name", F.coalesce("n", F.lit(0)).alias("n"))
            )

        rows_read = 0
        if not by_name or to_write:
            raw = batch_frame(to_write)
            written = counts
            if to_write is not None:
                written = counts.where(F.col("name").isin(to_write))
            elif not whole_folder and (mode == "overwrite" and not cfg.overwrite_schema or cfg.read_mode == "latest"):
                written = counts.where(F.col("name") == F.lit(summary["last"]))
            expected = int(written.agg(F.sum("n")).first()[0] or 0)
            counted, obs = count_reads(raw)
            data_cols = [c for c in raw.columns if c != "source_file"]
            shaped = (
                counted.select(*data_cols, "source_file")
                if keep_source_file
                else counted.select(*data_cols)
            )
            transformed = apply_transforms(shaped, cfg.transforms)
            if existed and not cfg.overwrite_schema:
                raise_drift(
                    compare_schemas(
                        transformed.schema,
                        spark.table(target.name).schema,
                        unordered=[*in_folders, *partition_columns(spark, target)],
                    ),
                    f"batch against {target.name}",
                )
            write_mode = "overwrite" if mode == "overwrite" else "append"
            external = cfg.tgt_location if cfg.tgt_table_type == "external" else None
            res = write_verified(
                spark,
                transformed,
                target,
                write_mode,
                cfg.write_format or "parquet",
                external_location=external,
                options=cfg.write_options or None,
                observation=obs,
                expected=expected,
            )
            rows_read = res.rows_read
            result.written = True
            rec = reconcile(res.rows_read, res.rows_landed)
            result.pre_load_cnt = rec["pre_load_cnt"]
            result.post_load_cnt = rec["post_load_cnt"]
            result.difference = rec["difference"]

        append_log(spark, cfg, counts, run_id)
        result.files_loaded = int(summary["files"])
        result.rows_loaded = rows_read
        result.loaded_files = names or []
        if cfg.read_mode == "incremental" and not repair_skipped:
            result.mark = max(mark or "", summary["last"])
        return result
    finally:
        if stored is not None:
            stored.unpersist()


def _has_header(cfg: JobConfig) -> bool:
    options = {k.lower(): str(v).lower() for k, v in (cfg.read_options or {}).items()}
    return cfg.src_format == "csv" and options.get("header") == "true"


def _typed_like(columns: T.StructType, table: T.StructType) -> T.StructType:
    """The columns of a text file, each with the type it has in the table."""
    types = {f.name: f.dataType for f in table.fields}
    return T.StructType([T.StructField(c.name, types.get(c.name, c.dataType)) for c in columns.fields])


def read_folder(spark: SparkSession, fmt: str, folder: str, options: dict, schema, in_folders=()) -> DataFrame:
    """Every data file below ``folder`` in one scan, tagged with its entry.

    Spark lists the folder itself (in parallel for large trees) and skips
    hidden and empty files, so no file list passes through the driver.
    """
    base = folder.rstrip("/")
    opts = {**(options or {}), "recursiveFileLookup": "true"}
    return with_origin(read_source(spark, fmt, glob_escape(base), opts, schema), qualified(spark, base), list(in_folders))


def deep_clone(
    spark: SparkSession,
    config: JobConfig | dict | str,
    clone: TableRef,
) -> int:
    """Copy the whole source (rows and stored schema) into a new managed table.

    Transforms and the ingestion log are bypassed.  The clone's files are
    its own, so it survives the deletion of the source.  Returns the rows
    copied.
    """
    cfg = as_config(config)
    require_database(spark, clone)
    if table_exists(spark, clone):
        raise TableExists(f"clone target {clone.name} already exists")
    if not list_folder(spark, cfg.src_path).agg(F.count(F.lit(1))).first()[0]:
        raise BadSourcePath(f"source path {cfg.src_path!r} is empty or missing")
    schema = None
    if cfg.src_format in SELF_DESCRIBING:
        # Columns that only some files have belong to the clone as well. Empty files have no
        # layout and are passed over here; a damaged one still fails when its rows are read.
        options = {**(cfg.read_options or {}), "mergeSchema": "true", "ignoreCorruptFiles": "true"}
        schema = read_folder(spark, cfg.src_format, cfg.src_path, options, None).drop("source_file").schema
    raw = read_folder(spark, cfg.src_format, cfg.src_path, cfg.read_options, schema).drop("source_file")
    res = write_verified(spark, raw, clone, "append", cfg.write_format or "parquet")
    return res.rows_landed
