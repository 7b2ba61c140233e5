"""The loader's metadata tables, read from one folder of Parquet tables.

A deployment keeps, next to its data, the job configs, the target layouts,
listings of the landing folders, the stored layout of each delivered file,
the delivered rows, the run history and the ingestion log.  The audit
reports read them from ``<root>/<name>.parquet``; Catalyst prunes columns
and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "job_configs",
    "target_columns",
    "landing_files",
    "file_columns",
    "delivered_records",
    "job_runs",
    "ingestion_log",
)

# The record columns of a delivery, in their usual file order.
RECORD_COLUMNS = (
    "doc_no",
    "doc_line",
    "company_code",
    "account_code",
    "posting_date",
    "value_date",
    "entry_date",
    "amount",
    "currency",
    "description",
    "ext_batch_ref",
    "note",
    "changed_at",
)

# The twelve columns a standard delivery carries (``note`` only appears in
# files whose layout adds it).
LOADED_COLUMNS = tuple(c for c in RECORD_COLUMNS if c != "note")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One metadata table from ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class LoaderTables:
    """Lazy accessors for the metadata tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
