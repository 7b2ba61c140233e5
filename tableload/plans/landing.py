"""Reports over the landing listings: what an incremental run would do.

All of them work on entries (listing rows), not on delivered rows, except
where a row count is needed; row counts are pre-aggregated per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.functions.names import default_mark, is_conforming, stamp_seconds
from tableload.operators.dominance import count_dominating
from tableload.operators.entries import utc_day
from tableload.operators.quantiles import exact_percentiles
from tableload.plans.common import CONFIG_CTES, Inputs

# ---------------------------------------------------------------- marks


def high_water_mark_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Each configured table's mark: greatest logged name, or the default."""
    return Inputs(spark, root).marked_configs.select("config_id", "src_table", "mark")


HIGH_WATER_MARK_BY_TABLE_SQL = CONFIG_CTES + "SELECT config_id, src_table, mark FROM mk"


def pending_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry named strictly above its table's mark, readable or not."""
    e = Inputs(spark, root).marked_entries
    return e.where(F.col("name") > F.col("mark")).select(
        "config_id", "path", "name", "size", "modified_at"
    )


PENDING_DELIVERIES_SQL = CONFIG_CTES + """
SELECT e.config_id, e.path, e.name, e.size, e.modified_at
FROM ent e JOIN mk USING (config_id) WHERE e.name > mk.mark
"""


def latest_delivery_by_table(spark: SparkSession, root: str) -> DataFrame:
    """The entry a latest-file run reads: the greatest full path per config."""
    e = Inputs(spark, root).entries
    best = e.groupBy("config_id").agg(
        F.max_by(F.struct("path", "size", "modified_at"), F.col("path")).alias("b")
    )
    return best.select("config_id", "b.path", "b.size", "b.modified_at")


LATEST_DELIVERY_BY_TABLE_SQL = CONFIG_CTES + """
SELECT config_id, arg_max(path, path) AS path, arg_max(size, path) AS size,
       arg_max(modified_at, path) AS modified_at
FROM ent GROUP BY config_id
"""


def pending_backlog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per config: pending entries, readable ones, bytes, rows, oldest arrival."""
    inp = Inputs(spark, root)
    pend = inp.counted(inp.marked_entries.where(F.col("name") > F.col("mark")))
    agg = pend.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.count_if(F.col("readable")).alias("n_readable"),
        F.sum("size").alias("pending_bytes"),
        F.sum(F.when(F.col("readable"), F.col("n_rows")).otherwise(0)).alias("pending_rows"),
        F.min("modified_at").alias("oldest_pending_at"),
    )
    zero = F.lit(0).cast("bigint")
    return inp.configs.select("config_id").join(agg, "config_id", "left").select(
        "config_id",
        F.coalesce("n_pending", zero).alias("n_pending"),
        F.coalesce("n_readable", zero).alias("n_readable"),
        F.coalesce("pending_bytes", zero).alias("pending_bytes"),
        F.coalesce("pending_rows", zero).alias("pending_rows"),
        "oldest_pending_at",
    )


PENDING_BACKLOG_SUMMARY_SQL = CONFIG_CTES + """
, p AS (
  SELECT e.config_id, e.size, e.modified_at,
         (e.source_file IN (SELECT source_file FROM rd)) AS readable,
         coalesce(n.n, 0) AS n_rows
  FROM ent e JOIN mk USING (config_id) LEFT JOIN cnt n USING (source_file)
  WHERE e.name > mk.mark)
SELECT c.config_id,
       count(p.config_id) AS n_pending,
       count(*) FILTER (WHERE p.readable) AS n_readable,
       coalesce(sum(p.size), 0)::BIGINT AS pending_bytes,
       coalesce(sum(CASE WHEN p.readable THEN p.n_rows ELSE 0 END), 0)::BIGINT AS pending_rows,
       min(p.modified_at) AS oldest_pending_at
FROM cfg c LEFT JOIN p USING (config_id) GROUP BY c.config_id
"""


def late_skipped_entries(inp: Inputs) -> DataFrame:
    """Readable entries at or below the mark that no log row names."""
    below = inp.marked_entries.where(F.col("readable") & (F.col("name") <= F.col("mark")))
    return inp.unlogged(below)


def late_skipped_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Readable deliveries an incremental loader will never pick up."""
    inp = Inputs(spark, root)
    return inp.counted(late_skipped_entries(inp)).select(
        "config_id", "name", "modified_at", "n_rows"
    )


LATE_SKIPPED_DELIVERIES_SQL = CONFIG_CTES + """
SELECT r.config_id, r.name, r.modified_at, r.n_rows
FROM rent r JOIN mk USING (config_id)
WHERE r.name <= mk.mark
  AND NOT EXISTS (SELECT 1 FROM ingestion_log g
                  WHERE g.file_name = r.name OR g.file_name = r.path)
"""


def stray_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries not following the table's delivery naming, and whether they
    sort above the mark (where a load would pick them up and move the mark
    past later deliveries)."""
    e = Inputs(spark, root).marked_entries
    return e.where(~is_conforming(F.col("name"), F.col("src_table"))).select(
        "config_id", "name", (F.col("name") > F.col("mark")).alias("above_mark")
    )


STAMP_SQL_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z(/|\.[A-Za-z]+)?$"
)

STRAY_ENTRIES_SQL = CONFIG_CTES + f"""
SELECT e.config_id, e.name, e.name > mk.mark AS above_mark
FROM ent e JOIN mk USING (config_id)
WHERE NOT (starts_with(e.name, lower(e.src_table) || '_')
           AND regexp_matches(substr(e.name, length(e.src_table) + 2), '{STAMP_SQL_REGEX}'))
"""


def unreadable_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries with no stored layout, with the reason they cannot be read."""
    e = Inputs(spark, root).entries.where(~F.col("readable"))
    name = F.col("name")
    reason = (
        F.when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when((F.col("size") == 0) & ~name.endswith("/"), F.lit("zero_byte"))
        .otherwise(F.lit("no_layout"))
    )
    return e.select("config_id", "path", reason.alias("reason"))


UNREADABLE_ENTRIES_SQL = CONFIG_CTES + """
SELECT config_id, path,
       CASE WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden'
            WHEN size = 0 AND NOT ends_with(name, '/') THEN 'zero_byte'
            ELSE 'no_layout' END AS reason
FROM ent WHERE source_file NOT IN (SELECT source_file FROM rd)
"""


def out_of_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Readable entries that arrived after a later-named one had arrived.

    ``n_overtaken`` is a dominance count per config (greater name, earlier
    arrival), computed without pairs and without gathering a config's
    listing into one task (see ``operators.dominance``).
    """
    e = Inputs(spark, root).entries.where(F.col("readable")).select(
        "config_id", "name", "modified_at"
    )
    counted = count_dominating(e, ["config_id"], "name", "modified_at")
    return counted.where(F.col("n_dominating") > 0).select(
        "config_id", "name", "modified_at", F.col("n_dominating").alias("n_overtaken")
    )


OUT_OF_ORDER_ARRIVALS_SQL = CONFIG_CTES + """
, r AS (SELECT * FROM ent WHERE source_file IN (SELECT source_file FROM rd))
SELECT a.config_id, a.name, a.modified_at, count(*) AS n_overtaken
FROM r a JOIN r b ON a.config_id = b.config_id AND b.name > a.name
                 AND b.modified_at < a.modified_at
GROUP BY 1, 2, 3
"""


def new_delivery_row_counts(spark: SparkSession, root: str, config_id: int = 1001) -> DataFrame:
    """Rows and change-time span of each readable delivery above the mark."""
    inp = Inputs(spark, root)
    new = inp.marked_entries.where(
        (F.col("config_id") == config_id) & F.col("readable") & (F.col("name") > F.col("mark"))
    ).select("source_file")
    spans = (
        inp.tables.delivered_records.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    return new.join(spans, "source_file", "left").select(
        "source_file",
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        "first_changed_at",
        "last_changed_at",
    )


NEW_DELIVERY_ROW_COUNTS_SQL = CONFIG_CTES + """
SELECT r.source_file, count(d.source_file) AS n_rows,
       min(d.changed_at) AS first_changed_at, max(d.changed_at) AS last_changed_at
FROM rent r JOIN mk USING (config_id)
LEFT JOIN delivered_records d ON d.source_file = r.source_file
WHERE r.config_id = 1001 AND r.name > mk.mark
GROUP BY r.source_file
"""


def daily_delivery_volume(spark: SparkSession, root: str) -> DataFrame:
    """Entries, bytes and delivered rows per config and UTC arrival day."""
    inp = Inputs(spark, root)
    e = inp.counted(inp.entries).withColumn("day", utc_day(F.col("modified_at")))
    return e.groupBy("config_id", "day").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("readable")).alias("n_readable"),
        F.sum("size").alias("bytes"),
        F.sum(F.when(F.col("readable"), F.col("n_rows")).otherwise(0)).alias("n_rows"),
    )


DAILY_DELIVERY_VOLUME_SQL = CONFIG_CTES + """
SELECT e.config_id, CAST(timezone('UTC', e.modified_at) AS DATE) AS day,
       count(*) AS n_entries,
       count(*) FILTER (WHERE e.source_file IN (SELECT source_file FROM rd)) AS n_readable,
       sum(e.size)::BIGINT AS bytes,
       sum(CASE WHEN e.source_file IN (SELECT source_file FROM rd)
                THEN coalesce(n.n, 0) ELSE 0 END)::BIGINT AS n_rows
FROM ent e LEFT JOIN cnt n USING (source_file)
GROUP BY 1, 2
"""


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without a readable delivery, between first and last arrival."""
    e = Inputs(spark, root).entries.where(F.col("readable"))
    days = e.select("config_id", utc_day(F.col("modified_at")).alias("day")).distinct()
    w = Window.partitionBy("config_id").orderBy("day")
    nxt = days.withColumn("next_day", F.lead("day").over(w))
    gaps = nxt.where(F.datediff("next_day", "day") > 1)
    return gaps.select(
        "config_id",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "day") - 1).cast("int").alias("gap_days"),
    )


DELIVERY_GAPS_SQL = CONFIG_CTES + """
, d AS (SELECT DISTINCT config_id, CAST(timezone('UTC', modified_at) AS DATE) AS day
        FROM ent WHERE source_file IN (SELECT source_file FROM rd)),
n AS (SELECT config_id, day, lead(day) OVER (PARTITION BY config_id ORDER BY day) AS nd FROM d)
SELECT config_id, CAST(day + 1 AS DATE) AS gap_start, CAST(nd - 1 AS DATE) AS gap_end,
       CAST(nd - day - 1 AS INTEGER) AS gap_days
FROM n WHERE nd - day > 1
"""


def approx_delivery_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail of arrival lag after the time stamped in the name.

    ``percentile_approx`` keeps a mergeable sketch per config, so the
    quantiles are computed with partial aggregation and bounded memory.
    """
    e = Inputs(spark, root).entries
    lag = e.select(
        "config_id",
        (
            F.unix_micros(F.col("modified_at")).cast("double") / 1e6
            - stamp_seconds(F.col("name"), F.col("src_table"))
        ).alias("lag"),
    ).where(F.col("lag").isNotNull())
    q = lag.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], 10000).alias("q"),
    )
    return q.select(
        "config_id",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
    )


def freshness_by_table(
    spark: SparkSession, root: str, as_of: str = "2025-03-01T00:00:00Z"
) -> DataFrame:
    """Last readable arrival, hours since then, and arrivals in the last 30 days."""
    inp = Inputs(spark, root)
    at = F.to_timestamp(F.lit(as_of.replace("Z", "+00:00")), "yyyy-MM-dd'T'HH:mm:ssXXX")
    e = inp.entries.where(F.col("readable"))
    agg = e.groupBy("config_id").agg(
        F.max("modified_at").alias("last_arrival"),
        F.count_if(
            (F.col("modified_at") >= at - F.expr("INTERVAL 30 DAYS"))
            & (F.col("modified_at") < at)
        ).alias("n_last_30d"),
    )
    return inp.configs.select("config_id").join(agg, "config_id", "left").select(
        "config_id",
        "last_arrival",
        ((F.unix_micros(at) - F.unix_micros(F.col("last_arrival"))) / F.lit(3.6e9)).alias(
            "hours_since"
        ),
        F.coalesce("n_last_30d", F.lit(0).cast("bigint")).alias("n_last_30d"),
    )


FRESHNESS_BY_TABLE_SQL = CONFIG_CTES + """
, r AS (SELECT * FROM ent WHERE source_file IN (SELECT source_file FROM rd))
SELECT c.config_id, max(r.modified_at) AS last_arrival,
       (epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch_us(max(r.modified_at))) / 3.6e9
         AS hours_since,
       count(r.config_id) FILTER (WHERE r.modified_at >= TIMESTAMPTZ '2025-01-30 00:00:00+00'
                                  AND r.modified_at < TIMESTAMPTZ '2025-03-01 00:00:00+00')
         AS n_last_30d
FROM cfg c LEFT JOIN r USING (config_id) GROUP BY c.config_id
"""


def incremental_replay(
    spark: SparkSession,
    root: str,
    config_id: int = 1001,
    first_day: str = "2022-10-01",
    last_day: str = "2025-02-28",
) -> DataFrame:
    """Replay daily incremental runs over a table's history.

    The mark only grows, and after each daily run it equals the greatest
    name among readable entries arrived so far (or the default), since a
    run loads every arrived entry above it.  So an entry loads on the day it
    becomes visible exactly when its name exceeds the running maximum of the
    days before: one aggregate per day and one running max over days, no
    sequential loop.
    """
    inp = Inputs(spark, root)
    start = F.to_date(F.lit(first_day))
    end = F.to_date(F.lit(last_day))
    e = (
        inp.counted(inp.entries.where((F.col("config_id") == config_id) & F.col("readable")))
        .withColumn("day", F.greatest(utc_day(F.col("modified_at")), start))
        .where(F.col("day") <= end)
    )
    daily = e.groupBy("day").agg(F.max("name").alias("day_max"), F.first("src_table").alias("t"))
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dflt = default_mark(F.first("t", ignorenulls=True).over(Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))
    marks = daily.select(
        "day",
        F.greatest(dflt, F.max("day_max").over(run)).alias("mark_after"),
        F.greatest(dflt, F.coalesce(
            F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)),
            dflt,
        )).alias("mark_before"),
    )
    loaded = e.join(marks, "day").where(F.col("name") > F.col("mark_before"))
    return loaded.groupBy(F.col("day").alias("run_date")).agg(
        F.count(F.lit(1)).alias("files_loaded"),
        F.sum("n_rows").alias("rows_loaded"),
        F.first("mark_after").alias("mark_after"),
    )


def load_latency_by_table(spark: SparkSession, root: str) -> DataFrame:
    """How long deliveries waited in the landing zone before being loaded.

    Per config: readable entries that the log names (by entry name or full
    path), and the median and 95th percentile, in hours, of the time from
    arrival to the entry's first log row.  Percentiles are exact
    (interpolated), computed over per-entry latencies.
    """
    inp = Inputs(spark, root)
    log = inp.tables.ingestion_log.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.min("loaded_at").alias("first_loaded_at")
    )
    e = inp.entries.where(F.col("readable")).select("config_id", "name", "path", "modified_at")
    by_name = e.join(log, e["name"] == log["file_name"]).select(
        "config_id", "path", "modified_at", "first_loaded_at"
    )
    by_path = e.join(log, e["path"] == log["file_name"]).select(
        "config_id", "path", "modified_at", "first_loaded_at"
    )
    first = by_name.unionByName(by_path).groupBy("config_id", "path").agg(
        F.min("first_loaded_at").alias("loaded_at"), F.first("modified_at").alias("arrived_at")
    )
    hours = (F.unix_micros("loaded_at") - F.unix_micros("arrived_at")) / F.lit(3.6e9)
    latency = first.select("config_id", hours.alias("hours"))
    return exact_percentiles(
        latency, ["config_id"], "hours", {"p50_hours": 0.5, "p95_hours": 0.95}
    ).withColumnRenamed("n", "n_loaded")


LOAD_LATENCY_BY_TABLE_SQL = CONFIG_CTES + """
, lg AS (SELECT file_name, min(loaded_at) AS t FROM ingestion_log
         WHERE file_name IS NOT NULL GROUP BY 1),
m AS (SELECT r.config_id, r.path, any_value(r.modified_at) AS arrived_at, min(lg.t) AS loaded_at
      FROM rent r JOIN lg ON lg.file_name = r.name OR lg.file_name = r.path
      GROUP BY 1, 2)
SELECT config_id, count(*) AS n_loaded,
       quantile_cont((epoch_us(loaded_at) - epoch_us(arrived_at)) / 3.6e9, 0.5) AS p50_hours,
       quantile_cont((epoch_us(loaded_at) - epoch_us(arrived_at)) / 3.6e9, 0.95) AS p95_hours
FROM m GROUP BY 1
"""
