"""Shared inputs of the reports: configs, their entries, marks and counts.

Every report takes ``(spark, root)``, where ``root`` is the folder holding
the loader's metadata tables.  :class:`Inputs` builds the common derived
frames lazily; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.config import valid_configs
from tableload.operators.entries import (
    config_entries,
    rows_per_file,
    with_readability,
    with_row_counts,
)
from tableload.operators.marks import with_marks
from tableload.sources.metadata import LoaderTables


class Inputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = LoaderTables(spark, root)

    @cached_property
    def configs(self) -> DataFrame:
        """Strict-JSON configs: config_id, src_table, src_path, read_mode."""
        return valid_configs(self.tables.job_configs).select(
            "config_id", "src_table", "src_path", "read_mode"
        )

    @cached_property
    def marked_configs(self) -> DataFrame:
        return with_marks(self.configs, self.tables.ingestion_log)

    @cached_property
    def entries(self) -> DataFrame:
        """Entries of every config with ``source_file`` and ``readable``."""
        return with_readability(
            config_entries(self.configs, self.tables.landing_files), self.tables.file_columns
        )

    @cached_property
    def marked_entries(self) -> DataFrame:
        """Entries with their config's ``mark``."""
        marks = self.marked_configs.select("config_id", "mark")
        return self.entries.join(marks, "config_id")

    def counted(self, entries: DataFrame) -> DataFrame:
        """Entries with ``n_rows`` of delivered rows (0 when none)."""
        return with_row_counts(entries, self.tables.delivered_records)

    @cached_property
    def file_counts(self) -> DataFrame:
        return rows_per_file(self.tables.delivered_records)

    def logged_names(self) -> DataFrame:
        """Distinct non-null file names of the ingestion log."""
        return (
            self.tables.ingestion_log.where(F.col("file_name").isNotNull())
            .select("file_name")
            .distinct()
        )

    def unlogged(self, entries: DataFrame) -> DataFrame:
        """Entries that no log row names by entry name or by full path."""
        names = self.logged_names()
        return entries.join(
            names, entries["name"] == names["file_name"], "left_anti"
        ).join(names, entries["path"] == names["file_name"], "left_anti")


# DuckDB text shared by the SQL statements of the reports: strict-JSON
# configs (DuckDB's validator accepts trailing commas, hence the regex),
# their entries, readable files, rows per file and marks.
CONFIG_CTES = r"""
WITH cfg AS (
  SELECT config_id,
         json_extract_string(config_text, '$.extracts.src_table') AS src_table,
         json_extract_string(config_text, '$.extracts.src_path') AS src_path
  FROM job_configs
  WHERE json_valid(config_text)
    AND json_type(config_text) = 'OBJECT'
    AND NOT regexp_matches(config_text, ',\s*[}\]]')
), ent AS (
  SELECT c.config_id, c.src_table, l.path, l.name, l.size, l.modified_at,
         regexp_replace(l.name, '/$', '') AS source_file
  FROM cfg c JOIN landing_files l ON l.path = c.src_path || '/' || l.name
), rd AS (
  SELECT DISTINCT source_file FROM file_columns
), cnt AS (
  SELECT source_file, count(*) AS n FROM delivered_records GROUP BY 1
), mk AS (
  SELECT c.config_id, c.src_table,
         coalesce(m.mx, lower(c.src_table) || '_2023-01-01T01:01:01.1644818Z') AS mark
  FROM cfg c LEFT JOIN (
    SELECT table_name, max(file_name) AS mx FROM ingestion_log
    WHERE file_name IS NOT NULL GROUP BY 1) m
  ON m.table_name = upper(c.src_table)
), rent AS (
  SELECT e.*, coalesce(n.n, 0) AS n_rows FROM ent e
  JOIN rd USING (source_file) LEFT JOIN cnt n USING (source_file)
)
"""
