"""Reports and transforms over delivered rows.

These are the reports that touch the big table.  Each one either stays a
narrow projection (no shuffle at all) or aggregates with map-side partial
aggregation before any exchange, so a delivery or an account holding a
third of all rows becomes a handful of partial counters, not a hot task.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.config import TransformStep, parse_config_column
from tableload.functions.dates import strict_date, standardize_date
from tableload.functions.text import has_other_whitespace, remove_spaces
from tableload.operators.entries import file_config_map
from tableload.operators.joins import join_lookup
from tableload.operators.versions import newest_versions
from tableload.operators.quantiles import exact_percentiles
from tableload.operators.transforms import apply_transforms_by_group
from tableload.plans.common import CONFIG_CTES, Inputs
from tableload.sources.metadata import LOADED_COLUMNS, RECORD_COLUMNS

# Delivered date columns and the pattern each arrives in.
DATE_PATTERNS = {
    "posting_date": "yyyyMMdd",
    "value_date": "dd.MM.yyyy",
    "entry_date": "dd/MM/yy",
}


def duplicate_rows_in_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries holding exact repeated rows, with their surplus copies."""
    recs = Inputs(spark, root).tables.delivered_records
    distinct_rows = recs.groupBy(*recs.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("source_file")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        .withColumn("n_surplus", F.col("n_rows") - F.col("n_distinct"))
        .where(F.col("n_surplus") > 0)
    )


DUPLICATE_ROWS_IN_DELIVERY_SQL = """
WITH d AS (SELECT source_file, count(*) AS copies FROM delivered_records GROUP BY ALL_COLUMNS)
SELECT source_file, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
       (sum(copies) - count(*))::BIGINT AS n_surplus
FROM d GROUP BY source_file HAVING sum(copies) > count(*)
""".replace(
    "GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join(("source_file",) + RECORD_COLUMNS)
)


def redelivered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Document lines delivered in more than one file of the same table."""
    inp = Inputs(spark, root)
    lines = (
        inp.tables.delivered_records.where(F.col("doc_no").isNotNull())
        .select("source_file", "doc_no", "doc_line")
        .distinct()
    )
    owned = join_lookup(lines, file_config_map(inp.entries), "source_file")
    return (
        owned.groupBy("config_id", "doc_no", "doc_line")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where(F.col("n_files") >= 2)
    )


REDELIVERED_DOCUMENTS_SQL = CONFIG_CTES + """
, f AS (SELECT DISTINCT config_id, source_file FROM ent),
l AS (SELECT DISTINCT source_file, doc_no, doc_line FROM delivered_records WHERE doc_no IS NOT NULL)
SELECT f.config_id, l.doc_no, l.doc_line, count(*) AS n_files,
       min(l.source_file) AS first_file, max(l.source_file) AS last_file
FROM l JOIN f USING (source_file)
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def current_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each configured table's current rows: a document line that was delivered again
    replaces its earlier versions, in order of the deliveries' names."""
    inp = Inputs(spark, root)
    rows = inp.tables.delivered_records.select("source_file", *LOADED_COLUMNS, "note")
    owned = join_lookup(rows, file_config_map(inp.entries), "source_file")
    current = newest_versions(owned, ["config_id", "doc_no", "doc_line"], "source_file")
    return current.select("config_id", "source_file", *LOADED_COLUMNS, "note")


_LINE_COLUMNS = ", ".join(f"d.{c}" for c in (*LOADED_COLUMNS, "note"))
CURRENT_DOCUMENT_LINES_SQL = CONFIG_CTES + f"""
, f AS (SELECT DISTINCT config_id, source_file FROM ent),
d AS (SELECT f.config_id, d.source_file, {_LINE_COLUMNS} FROM f JOIN delivered_records d USING (source_file)),
v AS (SELECT config_id, doc_no, doc_line, max(source_file) AS source_file FROM d
      WHERE doc_no IS NOT NULL AND doc_line IS NOT NULL GROUP BY 1, 2, 3)
SELECT DISTINCT d.* FROM d JOIN v USING (config_id, doc_no, doc_line, source_file)
UNION ALL SELECT * FROM d WHERE doc_no IS NULL OR doc_line IS NULL
"""


def top_accounts_by_company(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` account codes with the most rows per company code.

    Counting is a partial aggregation; the rank filter lets Spark insert a
    per-partition group limit before the window's exchange.
    """
    recs = Inputs(spark, root).tables.delivered_records
    counts = (
        recs.where(F.col("company_code").isNotNull() & F.col("account_code").isNotNull())
        .groupBy("company_code", "account_code")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("company_code").orderBy(F.desc("n_rows"), F.asc("account_code"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("company_code", "rank", "account_code", "n_rows")
    )


TOP_ACCOUNTS_BY_COMPANY_SQL = """
WITH c AS (SELECT company_code, account_code, count(*) AS n_rows FROM delivered_records
           WHERE company_code IS NOT NULL AND account_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY company_code
                 ORDER BY n_rows DESC, account_code) AS INTEGER) AS rank FROM c)
SELECT company_code, rank, account_code, n_rows FROM r WHERE rank <= 5
"""


def approx_distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and approximate distinct documents per configured table.

    Rows are first reduced per file to a count and an HLL sketch of
    ``doc_no`` (partial aggregation), then the per-file sketches of a
    table's files are unioned.  No delivered row is joined or shuffled.
    """
    inp = Inputs(spark, root)
    per_file = inp.tables.delivered_records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("doc_no", 14).alias("sk"),
    )
    readable_files = (
        inp.entries.where(F.col("readable")).select("config_id", "source_file").distinct()
    )
    joined = readable_files.join(per_file, "source_file")
    return joined.groupBy("config_id").agg(
        F.sum("n").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("n_docs"),
    )


def row_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readable deliveries that are empty, or far from the table's median size."""
    inp = Inputs(spark, root)
    e = inp.counted(inp.entries.where(F.col("readable")))
    med = exact_percentiles(e, ["config_id"], "n_rows", {"median_rows": 0.5}).drop("n")
    j = e.join(med, "config_id")
    reason = (
        F.when(F.col("n_rows") == 0, F.lit("empty"))
        .when(F.col("n_rows") > 10 * F.col("median_rows"), F.lit("high"))
        .when(F.col("n_rows") < F.col("median_rows") / 10, F.lit("low"))
    )
    return (
        j.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("config_id", "source_file", "n_rows", F.col("median_rows").cast("double"), "reason")
    )


ROW_COUNT_ANOMALIES_SQL = CONFIG_CTES + """
, m AS (SELECT config_id, median(n_rows) AS median_rows FROM rent GROUP BY 1),
x AS (SELECT r.config_id, r.source_file, r.n_rows, CAST(m.median_rows AS DOUBLE) AS median_rows,
             CASE WHEN r.n_rows = 0 THEN 'empty'
                  WHEN r.n_rows > 10 * m.median_rows THEN 'high'
                  WHEN r.n_rows < m.median_rows / 10 THEN 'low' END AS reason
      FROM rent r JOIN m USING (config_id))
SELECT * FROM x WHERE reason IS NOT NULL
"""


def _unpivot(df: DataFrame, ids: list[str], columns: dict[str, list]) -> DataFrame:
    """Rows ``ids..., column_name, <measures>`` from per-column measure groups."""
    parts = []
    for name, measures in columns.items():
        parts.append(F.struct(F.lit(name).alias("column_name"), *measures))
    return df.select(*ids, F.explode(F.array(*parts)).alias("u")).select(*ids, "u.*")


def null_profile_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULLs per record column, for every delivery."""
    recs = Inputs(spark, root).tables.delivered_records
    agg = recs.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in RECORD_COLUMNS],
    )
    return _unpivot(
        agg,
        ["source_file"],
        {c: [F.col("n_rows").alias("n_rows"), F.col(f"null_{c}").alias("n_null")] for c in RECORD_COLUMNS},
    )


NULL_PROFILE_BY_DELIVERY_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM delivered_records GROUP BY 1"
    for c in RECORD_COLUMNS
)

PROFILED_TEXT_COLUMNS = ("doc_no", "account_code", "currency", "description")


def whitespace_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Padded values, doubled spaces and non-space whitespace per text column."""
    recs = Inputs(spark, root).tables.delivered_records
    measures = []
    for c in PROFILED_TEXT_COLUMNS:
        col = F.col(c)
        measures += [
            F.count(col).alias(f"{c}__v"),
            F.count_if(col.startswith(" ") | col.endswith(" ")).alias(f"{c}__p"),
            F.count_if(col.contains("  ")).alias(f"{c}__d"),
            F.count_if(has_other_whitespace(col)).alias(f"{c}__o"),
        ]
    agg = recs.agg(*measures)
    return _unpivot(
        agg,
        [],
        {
            c: [
                F.col(f"{c}__v").alias("n_values"),
                F.col(f"{c}__p").alias("n_padded"),
                F.col(f"{c}__d").alias("n_double"),
                F.col(f"{c}__o").alias("n_other_ws"),
            ]
            for c in PROFILED_TEXT_COLUMNS
        },
    )


# RE2 class of the Unicode White_Space characters other than U+0020.
_OTHER_WS_RE2 = r"[\t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

WHITESPACE_ANOMALIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n_values, "
    f"count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' ')) AS n_padded, "
    f"count(*) FILTER (WHERE contains({c}, '  ')) AS n_double, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '{_OTHER_WS_RE2}')) AS n_other_ws "
    f"FROM delivered_records"
    for c in PROFILED_TEXT_COLUMNS
)


def date_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Non-null date values that fail a strict parse, per delivery and column."""
    recs = Inputs(spark, root).tables.delivered_records
    measures = []
    for c, pattern in DATE_PATTERNS.items():
        col = F.col(c)
        measures += [
            F.count(col).alias(f"{c}__v"),
            F.count_if(col.isNotNull() & strict_date(col, pattern).isNull()).alias(f"{c}__b"),
        ]
    agg = recs.groupBy("source_file").agg(*measures)
    out = _unpivot(
        agg,
        ["source_file"],
        {
            c: [F.col(f"{c}__v").alias("n_values"), F.col(f"{c}__b").alias("n_bad")]
            for c in DATE_PATTERNS
        },
    )
    return out.where(F.col("n_bad") > 0)


def _strict_sql(c: str, pattern: str) -> str:
    """DuckDB text of the strict parse of column ``c`` (a DATE or NULL)."""
    if pattern == "yyyyMMdd":
        rx, fmt, val = "^[0-9]{8}$", "%Y%m%d", c
    elif pattern == "dd.MM.yyyy":
        rx, fmt, val = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$", "%d.%m.%Y", c
    else:
        rx, fmt, val = "^[0-9]{2}/[0-9]{2}/[0-9]{2}$", "%d/%m/%Y", f"substr({c}, 1, 6) || '20' || substr({c}, 7, 2)"
    return (
        f"CASE WHEN regexp_matches({c}, '{rx}') AND year(try_strptime({val}, '{fmt}')) >= 1 "
        f"THEN CAST(try_strptime({val}, '{fmt}') AS DATE) END"
    )


DATE_PARSE_FAILURES_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count({c}) AS n_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_strict_sql(c, p)}) IS NULL) AS n_bad "
    f"FROM delivered_records GROUP BY 1"
    for c, p in DATE_PATTERNS.items()
) + ") WHERE n_bad > 0"


def _rewrite(spark: SparkSession, root: str, column: str, expr) -> DataFrame:
    recs = Inputs(spark, root).tables.delivered_records
    return recs.select("source_file", "doc_no", "doc_line", expr.alias(column))


def standardize_posting_date(spark: SparkSession, root: str) -> DataFrame:
    """posting_date from ``yyyyMMdd`` to ``yyyy-MM-dd`` text; bad values NULL."""
    return _rewrite(spark, root, "posting_date", standardize_date("posting_date", "yyyyMMdd"))


def standardize_value_date(spark: SparkSession, root: str) -> DataFrame:
    """value_date from ``dd.MM.yyyy`` to ``yyyy-MM-dd`` text; bad values NULL."""
    return _rewrite(spark, root, "value_date", standardize_date("value_date", "dd.MM.yyyy"))


def standardize_entry_date(spark: SparkSession, root: str) -> DataFrame:
    """entry_date from ``dd/MM/yy`` (year 2000 + yy) to ``yyyy-MM-dd`` text."""
    return _rewrite(spark, root, "entry_date", standardize_date("entry_date", "dd/MM/yy"))


def _std_sql(c: str) -> str:
    return (
        f"SELECT source_file, doc_no, doc_line, "
        f"strftime({_strict_sql(c, DATE_PATTERNS[c])}, '%Y-%m-%d') AS {c} FROM delivered_records"
    )


STANDARDIZE_POSTING_DATE_SQL = _std_sql("posting_date")
STANDARDIZE_VALUE_DATE_SQL = _std_sql("value_date")
STANDARDIZE_ENTRY_DATE_SQL = _std_sql("entry_date")


def remove_spaces_from_codes(spark: SparkSession, root: str) -> DataFrame:
    """account_code and currency without any U+0020; other characters kept."""
    recs = Inputs(spark, root).tables.delivered_records
    return recs.select(
        "source_file",
        "doc_no",
        "doc_line",
        remove_spaces("account_code", "all").alias("account_code"),
        remove_spaces("currency", "all").alias("currency"),
    )


REMOVE_SPACES_FROM_CODES_SQL = """
SELECT source_file, doc_no, doc_line, replace(account_code, ' ', '') AS account_code,
       replace(currency, ' ', '') AS currency FROM delivered_records
"""


def trim_description_spaces(spark: SparkSession, root: str) -> DataFrame:
    """description with U+0020 stripped from both ends only."""
    return _rewrite(spark, root, "description", remove_spaces("description", "trim"))


TRIM_DESCRIPTION_SPACES_SQL = """
SELECT source_file, doc_no, doc_line, trim(description, ' ') AS description FROM delivered_records
"""


def remove_description_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """description with every Unicode White_Space character removed."""
    return _rewrite(spark, root, "description", remove_spaces("description", "whitespace"))


REMOVE_DESCRIPTION_WHITESPACE_SQL = (
    "SELECT source_file, doc_no, doc_line, regexp_replace(description, "
    r"'[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')"
    " AS description FROM delivered_records"
)


def configured_chains(spark: SparkSession, root: str) -> dict[int, list[TransformStep]]:
    """Each strict-JSON config's transform chain, in document key order.

    Config documents are tiny and few (one per configured table); their
    transform sections are fetched to the driver because transforms are
    compiled into the plan.
    """
    cfg = parse_config_column(Inputs(spark, root).tables.job_configs).where(F.col("valid"))
    rows = cfg.select(
        "config_id",
        F.to_json(F.col("doc.transforms")).alias("t"),
        F.col("transform_names").alias("order"),
    ).collect()
    chains = {}
    for r in rows:
        spec = json.loads(r["t"]) if r["t"] else {}
        steps = []
        for name in r["order"] or []:
            raw = spec.get(name)
            body = json.loads(raw) if isinstance(raw, str) else (raw or {})
            steps.append(
                TransformStep(
                    name=name,
                    func_location=str(body.get("func_location") or "").strip(),
                    columns=list(body.get("Column_List") or []),
                    params=dict(body.get("params") or {}),
                )
            )
        chains[int(r["config_id"])] = steps
    return chains


def apply_configured_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Each configured table's rows with its transforms applied in order.

    Rows are tagged with their config through the file-to-config map, then
    all chains run in one pass (see ``apply_transforms_by_group``).
    User functions named by ``func_location`` must be importable.
    """
    inp = Inputs(spark, root)
    recs = inp.tables.delivered_records.select("source_file", *LOADED_COLUMNS)
    tagged = join_lookup(recs, file_config_map(inp.entries), "source_file")
    chains = configured_chains(spark, root)
    out = apply_transforms_by_group(tagged, "config_id", chains)
    return out.select("config_id", "source_file", *LOADED_COLUMNS)


def largest_deliveries(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` readable deliveries with the most rows per configured table.

    Rows are counted per file first (partial aggregation), then ranked per
    config with a group limit applied before the window's shuffle; ties go
    to the smaller name.  For sizing loads and spotting a hot source.
    """
    inp = Inputs(spark, root)
    e = inp.counted(inp.entries.where(F.col("readable")))
    w = Window.partitionBy("config_id").orderBy(F.desc("n_rows"), F.asc("name"))
    return (
        e.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("config_id", "rank", "name", "n_rows", "size")
    )


LARGEST_DELIVERIES_SQL = CONFIG_CTES + """
, r AS (SELECT config_id, name, n_rows, size,
               CAST(row_number() OVER (PARTITION BY config_id ORDER BY n_rows DESC, name) AS INTEGER)
                 AS rank
        FROM rent)
SELECT config_id, rank, name, n_rows, size FROM r WHERE rank <= 3
"""
