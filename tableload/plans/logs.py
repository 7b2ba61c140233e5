"""Reports over the ingestion log and the run history.

The log is append-only and keyed loosely (upper-case table name, base file
name), so these reports look for the ways its keys can mislead the mark,
and tie it to the runs and files it describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.functions.names import DEFAULT_MARK_SUFFIX
from tableload.operators.entries import rows_per_file
from tableload.operators.layouts import compare_layouts
from tableload.plans.common import CONFIG_CTES, Inputs
from tableload.plans.landing import late_skipped_entries
from tableload.sources.metadata import LoaderTables


def log_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Logged row counts that differ from the rows the named file holds."""
    inp = Inputs(spark, root)
    t = inp.tables
    readable = t.landing_files.select(
        "path", "name", F.regexp_replace("name", "/$", "").alias("source_file")
    ).join(t.file_columns.select("source_file").distinct(), "source_file")
    actual = readable.join(inp.file_counts, "source_file", "left").select(
        "path", "name", F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("actual_rows")
    )
    log = (
        t.ingestion_log.where(F.col("file_name").isNotNull() & F.col("row_count").isNotNull())
        .select("file_name", F.col("row_count").cast("bigint").alias("row_count"))
        .distinct()
    )
    by_name = log.join(actual, log["file_name"] == actual["name"]).select(
        "file_name", "row_count", "actual_rows"
    )
    by_path = log.join(actual, log["file_name"] == actual["path"]).select(
        "file_name", "row_count", "actual_rows"
    )
    return (
        by_name.unionByName(by_path)
        .where(F.col("row_count") != F.col("actual_rows"))
        .distinct()
    )


LOG_COUNT_CHECK_SQL = """
WITH rd AS (SELECT DISTINCT source_file FROM file_columns),
cnt AS (SELECT source_file, count(*) AS n FROM delivered_records GROUP BY 1),
a AS (SELECT l.path, l.name, coalesce(c.n, 0) AS actual_rows
      FROM landing_files l JOIN rd ON rd.source_file = regexp_replace(l.name, '/$', '')
      LEFT JOIN cnt c ON c.source_file = rd.source_file)
SELECT DISTINCT g.file_name, CAST(g.row_count AS BIGINT) AS row_count, a.actual_rows
FROM ingestion_log g JOIN a ON g.file_name = a.name OR g.file_name = a.path
WHERE g.file_name IS NOT NULL AND g.row_count IS NOT NULL AND g.row_count <> a.actual_rows
"""


def duplicate_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """File names logged two or more times, with the runs and times involved."""
    log = Inputs(spark, root).tables.ingestion_log.where(F.col("file_name").isNotNull())
    return (
        log.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_entries") >= 2)
    )


DUPLICATE_LOG_ENTRIES_SQL = """
SELECT file_name, count(*) AS n_entries, count(DISTINCT run_id) AS n_runs,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ingestion_log WHERE file_name IS NOT NULL
GROUP BY file_name HAVING count(*) >= 2
"""


def orphan_log_entries(spark: SparkSession, root: str) -> DataFrame:
    """Log rows naming files that are no longer in the landing zone."""
    t = Inputs(spark, root).tables
    log = t.ingestion_log.where(F.col("file_name").isNotNull())
    names = t.landing_files.select(F.col("name").alias("k"))
    paths = t.landing_files.select(F.col("path").alias("k"))
    orphans = log.join(names, log["file_name"] == names["k"], "left_anti").join(
        paths, log["file_name"] == paths["k"], "left_anti"
    )
    return orphans.groupBy("table_name", "file_name").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum(F.col("row_count").cast("bigint")).alias("total_rows"),
    )


ORPHAN_LOG_ENTRIES_SQL = """
SELECT table_name, file_name, count(*) AS n_entries, CAST(sum(row_count) AS BIGINT) AS total_rows
FROM ingestion_log g
WHERE file_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM landing_files l WHERE l.name = g.file_name OR l.path = g.file_name)
GROUP BY 1, 2
"""


def log_key_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Log rows whose keys hide them from the mark or mislead it."""
    inp = Inputs(spark, root)
    known = inp.configs.select(F.upper("src_table").alias("known_key")).distinct()
    log = inp.tables.ingestion_log.select("table_name", "file_name")
    tn = F.col("table_name")
    checked = log.join(
        known, F.upper(F.btrim(tn, F.lit(" "))) == F.col("known_key"), "left"
    )
    flags = F.array(
        F.when(tn != F.upper(tn), F.lit("not_upper")),
        F.when(tn != F.btrim(tn, F.lit(" ")), F.lit("padded")),
        F.when(F.col("file_name").isNull(), F.lit("null_file")),
        F.when(F.col("file_name").contains("/"), F.lit("full_path")),
        F.when(F.col("known_key").isNull(), F.lit("unknown_table")),
    )
    exploded = checked.select(tn, F.explode(flags).alias("anomaly")).where(
        F.col("anomaly").isNotNull()
    )
    return exploded.groupBy("table_name", "anomaly").agg(F.count(F.lit(1)).alias("n_rows"))


LOG_KEY_ANOMALIES_SQL = CONFIG_CTES + """
, k AS (SELECT DISTINCT upper(src_table) AS key FROM cfg),
f AS (
  SELECT table_name, 'not_upper' AS anomaly FROM ingestion_log WHERE table_name <> upper(table_name)
  UNION ALL SELECT table_name, 'padded' FROM ingestion_log WHERE table_name <> trim(table_name, ' ')
  UNION ALL SELECT table_name, 'null_file' FROM ingestion_log WHERE file_name IS NULL
  UNION ALL SELECT table_name, 'full_path' FROM ingestion_log WHERE contains(file_name, '/')
  UNION ALL SELECT table_name, 'unknown_table' FROM ingestion_log
    WHERE upper(trim(table_name, ' ')) NOT IN (SELECT key FROM k))
SELECT table_name, anomaly, count(*) AS n_rows FROM f GROUP BY 1, 2
"""


def run_load_totals(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows each run recorded in the log; runs that logged nothing give zeros."""
    t = Inputs(spark, root).tables
    per_run = (
        t.ingestion_log.where(F.col("run_id").isNotNull())
        .groupBy(F.col("run_id").cast("bigint").alias("run_id"))
        .agg(
            F.count(F.lit(1)).alias("n_log_rows"),
            F.count_distinct("file_name").alias("n_files"),
            F.sum(F.col("row_count").cast("bigint")).alias("rows_logged"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return t.job_runs.select("run_id", "config_id", "status").join(
        per_run, "run_id", "left"
    ).select(
        "run_id",
        "config_id",
        "status",
        F.coalesce("n_log_rows", zero).alias("n_log_rows"),
        F.coalesce("n_files", zero).alias("n_files"),
        F.coalesce("rows_logged", zero).alias("rows_logged"),
    )


RUN_LOAD_TOTALS_SQL = """
SELECT r.run_id, r.config_id, r.status,
       count(g.run_id) AS n_log_rows, count(DISTINCT g.file_name) AS n_files,
       coalesce(sum(g.row_count), 0)::BIGINT AS rows_logged
FROM job_runs r LEFT JOIN ingestion_log g ON g.run_id = r.run_id
GROUP BY 1, 2, 3
"""


def shared_mark_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Configs whose mark was set by a same-named table of another system."""
    inp = Inputs(spark, root)
    marks = inp.marked_configs.select("config_id", "src_table", "mark")
    custom = marks.where(
        F.col("mark") != F.concat(F.lower("src_table"), F.lit(DEFAULT_MARK_SUFFIX))
    )
    own_names = inp.entries.select("config_id", F.col("name").alias("mark")).distinct()
    not_own = custom.join(own_names, ["config_id", "mark"], "left_anti")
    owners = inp.entries.groupBy(F.col("name").alias("mark")).agg(
        F.min("config_id").alias("owner_config_id")
    )
    hidden = late_skipped_entries(inp).groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n_hidden")
    )
    return (
        not_own.join(owners, "mark", "left")
        .join(hidden, "config_id", "left")
        .select(
            "config_id",
            "mark",
            "owner_config_id",
            F.coalesce("n_hidden", F.lit(0).cast("bigint")).alias("n_hidden"),
        )
    )


SHARED_MARK_CONFLICTS_SQL = CONFIG_CTES + """
, own AS (SELECT DISTINCT config_id, name FROM ent),
hid AS (
  SELECT r.config_id, count(*) AS n FROM rent r JOIN mk USING (config_id)
  WHERE r.name <= mk.mark AND NOT EXISTS (
    SELECT 1 FROM ingestion_log g WHERE g.file_name = r.name OR g.file_name = r.path)
  GROUP BY 1)
SELECT mk.config_id, mk.mark,
       (SELECT min(o.config_id) FROM own o WHERE o.name = mk.mark) AS owner_config_id,
       coalesce(hid.n, 0) AS n_hidden
FROM mk LEFT JOIN hid USING (config_id)
WHERE mk.mark <> lower(mk.src_table) || '_2023-01-01T01:01:01.1644818Z'
  AND NOT EXISTS (SELECT 1 FROM own o WHERE o.config_id = mk.config_id AND o.name = mk.mark)
"""


def _status(c: str = "status"):
    return F.upper(F.btrim(F.col(c), F.lit(" ")))


def run_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs by outcome, last successful finish and most frequent failure reason."""
    runs = Inputs(spark, root).tables.job_runs.withColumn("st", _status())
    counts = runs.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("st") == "SUCCEEDED").alias("n_succeeded"),
        F.count_if(F.col("st") == "FAILED").alias("n_failed"),
        F.count_if(F.col("st") == "RUNNING").alias("n_running"),
        F.max(F.when(F.col("st") == "SUCCEEDED", F.col("ended_at"))).alias("last_success_at"),
    )
    errors = (
        runs.where((F.col("st") == "FAILED") & F.col("error_code").isNotNull())
        .groupBy("config_id", "error_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("config_id")
        .agg(F.min_by("error_code", F.struct(-F.col("n"), F.col("error_code"))).alias("top_error"))
    )
    return counts.join(errors, "config_id", "left")


RUN_HISTORY_SUMMARY_SQL = """
WITH r AS (SELECT *, upper(trim(status, ' ')) AS st FROM job_runs),
e AS (SELECT config_id, error_code, count(*) AS n FROM r
      WHERE st = 'FAILED' AND error_code IS NOT NULL GROUP BY 1, 2),
t AS (SELECT config_id, arg_min(error_code, (-n, error_code)) AS top_error FROM e GROUP BY 1)
SELECT r.config_id, count(*) AS n_runs,
       count(*) FILTER (WHERE st = 'SUCCEEDED') AS n_succeeded,
       count(*) FILTER (WHERE st = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE st = 'RUNNING') AS n_running,
       max(ended_at) FILTER (WHERE st = 'SUCCEEDED') AS last_success_at,
       any_value(t.top_error) AS top_error
FROM r LEFT JOIN t USING (config_id) GROUP BY r.config_id
"""


def stalled_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that never finished, and whether a later run has since succeeded."""
    runs = Inputs(spark, root).tables.job_runs.withColumn("st", _status())
    w = Window.partitionBy("config_id").orderBy("started_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_config = Window.partitionBy("config_id")
    ranked = runs.select(
        "run_id",
        "config_id",
        "started_at",
        "ended_at",
        (F.count(F.lit(1)).over(per_config) - F.count(F.lit(1)).over(w)).alias("n_later"),
        F.max(F.when(F.col("st") == "SUCCEEDED", F.col("started_at"))).over(per_config).alias(
            "last_success_start"
        ),
    )
    return ranked.where(F.col("ended_at").isNull()).select(
        "run_id",
        "config_id",
        "started_at",
        "n_later",
        F.coalesce(F.col("last_success_start") > F.col("started_at"), F.lit(False)).alias(
            "recovered"
        ),
    )


STALLED_RUNS_SQL = """
SELECT a.run_id, a.config_id, a.started_at,
       (SELECT count(*) FROM job_runs b WHERE b.config_id = a.config_id
          AND b.started_at > a.started_at) AS n_later,
       coalesce((SELECT bool_or(upper(trim(b.status, ' ')) = 'SUCCEEDED') FROM job_runs b
          WHERE b.config_id = a.config_id AND b.started_at > a.started_at), false) AS recovered
FROM job_runs a WHERE a.ended_at IS NULL
"""


def load_audit_by_run(spark: SparkSession, root: str) -> DataFrame:
    """What each loader run selected, read and landed, and how far its files' layouts
    differ from its target's.

    A run's files are those its log rows name, by base name; repeated log rows count once.
    Files stored alike are compared with their target once.
    """
    t = LoaderTables(spark, root)
    logged = t.ingestion_log.where(F.col("run_id").isNotNull()).distinct()
    landed = logged.groupBy("run_id").agg(F.sum("row_count").alias("rows_landed"))
    base_name = F.regexp_replace(F.regexp_replace("file_name", "/$", ""), "(?s)^.*/", "")
    files = logged.where(F.col("file_name").isNotNull()).select("run_id", base_name.alias("source_file")).distinct()
    files = files.join(t.job_runs.select("run_id", "config_id"), "run_id")

    columns = ["position", "column_name", "data_type"]
    layout = F.to_json(F.array_sort(F.collect_list(F.struct(*columns))))
    layouts = t.file_columns.groupBy("source_file").agg(layout.alias("layout"))
    pairs = files.select("config_id", "source_file").distinct().join(layouts, "source_file")
    target = t.target_columns.where(F.col("column_name") != "source_file").select("config_id", *columns)
    pairs = pairs.join(target.select("config_id").distinct(), "config_id", "left_semi")
    pairs = pairs.withColumn("layout_id", F.sha2("layout", 256))
    keys = ["config_id", "layout_id"]
    variants = pairs.select(*keys, "layout").distinct()
    stored = variants.select(*keys, F.inline(F.from_json("layout", T.ArrayType(t.file_columns.select(*columns).schema))))
    expected = variants.select(*keys).join(target, "config_id")
    findings = compare_layouts(stored, expected, keys)
    drift = findings.groupBy(*keys).agg(F.count(F.lit(1)).alias("drift"))
    drift = pairs.select("config_id", "source_file", "layout_id").join(drift, keys)

    rows = rows_per_file(t.delivered_records)
    measured = files.join(rows, "source_file", "left").join(drift, ["config_id", "source_file"], "left")
    selected = measured.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files_selected"), F.sum("n_rows").alias("rows_read"), F.sum("drift").alias("drift_findings")
    )
    runs = t.job_runs.select("run_id", "config_id", "status").join(selected, "run_id", "left").join(landed, "run_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files_selected", "rows_read", "rows_landed", "drift_findings")]
    return runs.select("run_id", "config_id", "status", *counts)


LOAD_AUDIT_BY_RUN_SQL = """
WITH lg AS (SELECT DISTINCT * FROM ingestion_log WHERE run_id IS NOT NULL),
f AS (SELECT DISTINCT run_id, regexp_replace(regexp_replace(file_name, '/$', ''), '^.*/', '', 's') AS source_file
      FROM lg WHERE file_name IS NOT NULL),
fr AS (SELECT f.*, r.config_id FROM f JOIN job_runs r USING (run_id)),
src AS (SELECT p.config_id, c.* FROM (SELECT DISTINCT config_id, source_file FROM fr
          WHERE config_id IN (SELECT config_id FROM target_columns WHERE column_name <> 'source_file')) p
        JOIN file_columns c USING (source_file)),
ref AS (SELECT p.source_file, t.* FROM (SELECT DISTINCT config_id, source_file FROM src) p
        JOIN target_columns t USING (config_id) WHERE t.column_name <> 'source_file'),
j AS (SELECT coalesce(s.config_id, r.config_id) AS config_id, coalesce(s.source_file, r.source_file) AS source_file,
             s.position AS sp, r.position AS rp, s.data_type AS st, r.data_type AS rt
      FROM src s FULL JOIN ref r ON s.config_id = r.config_id AND s.source_file = r.source_file AND s.column_name = r.column_name),
k AS (SELECT *, row_number() OVER (PARTITION BY config_id, source_file, sp IS NULL OR rp IS NULL ORDER BY sp) AS sr,
             row_number() OVER (PARTITION BY config_id, source_file, sp IS NULL OR rp IS NULL ORDER BY rp) AS rr FROM j),
dr AS (SELECT config_id, source_file, count(*) AS n FROM k
       WHERE sp IS NULL OR rp IS NULL OR st <> rt OR sr <> rr GROUP BY 1, 2),
cn AS (SELECT source_file, count(*) AS n FROM delivered_records GROUP BY 1),
sel AS (SELECT run_id, count(*) AS files, sum(cn.n) AS n_read, sum(dr.n) AS drift
        FROM fr LEFT JOIN cn USING (source_file) LEFT JOIN dr USING (config_id, source_file) GROUP BY 1),
ld AS (SELECT run_id, sum(row_count) AS n FROM lg GROUP BY 1)
SELECT run_id, config_id, status, coalesce(files, 0)::BIGINT AS files_selected, coalesce(n_read, 0)::BIGINT AS rows_read,
       coalesce(ld.n, 0)::BIGINT AS rows_landed, coalesce(drift, 0)::BIGINT AS drift_findings
FROM job_runs LEFT JOIN sel USING (run_id) LEFT JOIN ld USING (run_id)
"""
