"""Writing to catalog tables: stage, verify, then publish.

Every load first writes its batch into a staging table in the target's
database, counting rows as they are read (``DataFrame.observe``).  Only
when the staged row count equals the rows read is the batch published:

* new table            -- the staging table is renamed (managed) or its rows
                          are written to ``tgt_location``, which must be
                          empty unless the mode is overwrite;
* append               -- the staged rows are inserted by Spark's writer, in
                          the target's own format and partitions;
* managed overwrite    -- the old table is renamed aside, the staging table
                          takes its name, and only then is the old one
                          dropped.  A run stopped in between is finished by
                          the next one (:func:`finish_replacement`).

External overwrites rewrite the location through Spark and are not atomic.
Stream batches are moved file by file instead, so that a stopped move can go on.
Nothing outside the run's own staging table is ever deleted, except what an
overwrite replaces.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableload.config import qualified_name
from tableload.errors import CountDifference, DatabaseMissing
from tableload.sources.listing import filesystem


# Between a table's name and a load's own tag, in the names of its helper tables.
STAGING = "__staging_"
REPLACED = "__replaced_"


@dataclass
class TableRef:
    catalog: str
    schema: str
    table: str

    @property
    def name(self) -> str:
        return qualified_name(self.catalog, self.schema, self.table)

    @property
    def database(self) -> str:
        return qualified_name(self.catalog, self.schema, "")

    @property
    def short_name(self) -> str:
        """``schema.table``, the form ``ALTER TABLE ... RENAME TO`` accepts."""
        return qualified_name("", self.schema, self.table)

    def sibling(self, table: str) -> "TableRef":
        return TableRef(self.catalog, self.schema, table)


def database_exists(spark: SparkSession, ref: TableRef) -> bool:
    name = f"{ref.catalog}.{ref.schema}" if ref.catalog else ref.schema
    return bool(spark.catalog.databaseExists(name))


def table_exists(spark: SparkSession, ref: TableRef) -> bool:
    name = ".".join(p for p in (ref.catalog, ref.schema, ref.table) if p)
    return bool(spark.catalog.tableExists(name))


def require_database(spark: SparkSession, ref: TableRef) -> None:
    if not database_exists(spark, ref):
        raise DatabaseMissing(f"target database {ref.schema!r} does not exist")


def table_location(spark: SparkSession, ref: TableRef) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ref.name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise RuntimeError(f"no location for {ref.name}")


def table_format(spark: SparkSession, ref: TableRef) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ref.name}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Provider")


def partition_columns(spark: SparkSession, ref: TableRef) -> list[str]:
    name = ".".join(p for p in (ref.catalog, ref.schema, ref.table) if p)
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files below ``source`` to the same places below ``target``.

    A file appears in ``target`` whole or not at all, and can be taken up again after a
    stop: what has been moved is no longer in ``source``.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    root, from_fs = filesystem(spark, source)
    top, to_fs = filesystem(spark, target)
    same = from_fs.getUri().equals(to_fs.getUri())
    conf = spark._jsc.hadoopConfiguration()
    base = from_fs.getFileStatus(root).getPath().toString()
    files = from_fs.listFiles(root, True)
    while files.hasNext():
        found = files.next().getPath()
        below = found.toString()[len(base) :].lstrip("/")
        if below.rsplit("/", 1)[-1].startswith(("_", ".")):
            continue
        place = path(f"{top.toString().rstrip('/')}/{below}")
        to_fs.mkdirs(place.getParent())
        moved = found
        if not same and not to_fs.exists(place):
            # Copied under a hidden name first, so that no reader sees half a file.
            moved = path(place.getParent(), f"_{place.getName()}")
            spark._jvm.org.apache.hadoop.fs.FileUtil.copy(from_fs, found, to_fs, moved, False, True, conf)
        if not to_fs.exists(place) and not to_fs.rename(moved, place):
            raise RuntimeError(f"could not move {below} into {target}")
        if not same:
            from_fs.delete(found, False)


@dataclass
class WriteResult:
    rows_read: int
    rows_landed: int


def stage_batch(
    spark: SparkSession,
    df: DataFrame,
    target: TableRef,
    fmt: str,
    observed: Observation | None = None,
    options: dict | None = None,
) -> tuple[TableRef, int]:
    """Write ``df`` into a fresh staging table next to ``target``.

    Returns the staging table and its landed row count.  If ``observed`` is
    given it must already be attached to ``df`` upstream.
    """
    staging = target.sibling(f"{target.table.lower()}{STAGING}{uuid.uuid4().hex[:12]}")
    writer = df.write.format(fmt).mode("errorifexists")
    if options:
        writer = writer.options(**options)
    writer.saveAsTable(staging.name)
    landed = spark.table(staging.name).count()
    return staging, landed


def rename_table(spark: SparkSession, old: TableRef, new: TableRef) -> None:
    spark.sql(f"ALTER TABLE {old.name} RENAME TO {new.short_name}")


def finish_replacement(spark: SparkSession, target: TableRef) -> None:
    """Give a table its name back if an overwrite was stopped between two renames.

    The new rows were complete by then, so they take the name. If they are gone, the old
    table does. Otherwise the old table stays under its other name, to be dropped by hand.
    """
    if table_exists(spark, target):
        return
    database = ".".join(p for p in (target.catalog, target.schema) if p)
    names = {t.name for t in spark.catalog.listTables(database)}
    for old in sorted(n for n in names if n.startswith(f"{target.table.lower()}{REPLACED}")):
        new = old.replace(REPLACED, STAGING)
        rename_table(spark, target.sibling(new if new in names else old), target)
        return


def drop_table(spark: SparkSession, ref: TableRef) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {ref.name}")


def rows_for(df: DataFrame, target: TableRef) -> DataFrame:
    """``df`` with the columns of the table, by name. Columns that only the table has
    become NULL."""
    fields = df.sparkSession.table(target.name).schema.fields
    given = {c.lower() for c in df.columns}
    return df.select(
        *[F.col(f"`{f.name}`") if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )


def insert_rows(df: DataFrame, target: TableRef) -> None:
    """Append rows to a table by column name, whatever its format and partitions."""
    rows_for(df, target).write.insertInto(target.name)


def add_file(df: DataFrame, target: TableRef) -> None:
    """Append a small number of rows to an unpartitioned table as one file.

    The file is written to a folder of its own inside the table's and then moved out of
    it, so that any number of processes can append at the same time.
    """
    spark = df.sparkSession
    location = table_location(spark, target)
    own = f"{location.rstrip('/')}/_adding-{uuid.uuid4().hex}"
    rows_for(df, target).coalesce(1).write.format(table_format(spark, target)).save(own)
    move_files(spark, own, location)
    folder, fs = filesystem(spark, own)
    fs.delete(folder, True)
    spark.sql(f"REFRESH TABLE {target.name}")


def replace_rows(df: DataFrame, target: TableRef) -> None:
    """Replace all rows of an unpartitioned table, which is never missing or half written.

    The rows go to a new folder beside the table's, and then the table is pointed to it. The
    old folder stays, as a copy of the table before the change.
    """
    spark = df.sparkSession
    parent = table_location(spark, target).rstrip("/").rsplit("/", 1)[0]
    folder = f"{parent}/{target.table.lower()}-{uuid.uuid4().hex}"
    rows_for(df, target).write.format(table_format(spark, target)).save(folder)
    spark.sql(f"ALTER TABLE {target.name} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {target.name}")


def publish(
    spark: SparkSession,
    staging: TableRef,
    target: TableRef,
    mode: str,
    fmt: str,
    external_location: str | None = None,
) -> None:
    """Make the staged rows the target's (see the module docstring)."""
    exists = table_exists(spark, target)
    if external_location and (mode == "overwrite" or not exists):
        save_mode = "overwrite" if mode == "overwrite" else "errorifexists"
        spark.table(staging.name).write.format(fmt).mode(save_mode).option(
            "path", external_location
        ).saveAsTable(target.name)
        drop_table(spark, staging)
        return
    if not exists:
        spark.sql(f"ALTER TABLE {staging.name} RENAME TO {target.short_name}")
        return
    if mode == "overwrite":
        aside = target.sibling(staging.table.replace(STAGING, REPLACED))
        rename_table(spark, target, aside)
        try:
            rename_table(spark, staging, target)
        except Exception:
            rename_table(spark, aside, target)
            raise
        drop_table(spark, aside)
        return
    insert_rows(spark.table(staging.name), target)
    drop_table(spark, staging)
    spark.sql(f"REFRESH TABLE {target.name}")


def write_verified(
    spark: SparkSession,
    df: DataFrame,
    target: TableRef,
    mode: str,
    fmt: str,
    external_location: str | None = None,
    options: dict | None = None,
    observation: Observation | None = None,
    expected: int | None = None,
) -> WriteResult:
    """Stage ``df``, check rows read equal rows landed, then publish.

    ``mode`` is ``append`` or ``overwrite`` (the loader resolves ``ignore``
    and ``error`` before calling).  ``observation`` counts rows where they
    are read (attached with :func:`count_reads` before the transforms);
    without it rows are counted as they enter the write.  A count difference
    drops the staging table and raises :class:`CountDifference`, leaving the
    target as it was.  So does reading other than ``expected`` rows, the number
    that the batch's files hold.
    """
    if observation is None:
        df, observation = count_reads(df)
    staging, landed = stage_batch(spark, df, target, fmt, observation, options)
    read = int(observation.get["rows"])
    if read != landed:
        drop_table(spark, staging)
        raise CountDifference(read - landed, read, landed)
    if expected is not None and read != expected:
        drop_table(spark, staging)
        raise CountDifference(expected - read, expected, read)
    publish(spark, staging, target, mode, fmt, external_location)
    return WriteResult(rows_read=read, rows_landed=landed)


def count_reads(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the write action runs."""
    obs = Observation(f"rows_read_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def reconcile(pre_load_cnt: int, post_load_cnt: int) -> dict:
    """Counts of a load; raises :class:`CountDifference` when they differ."""
    diff = int(pre_load_cnt) - int(post_load_cnt)
    if diff != 0:
        raise CountDifference(diff, pre_load_cnt, post_load_cnt)
    return {"pre_load_cnt": pre_load_cnt, "post_load_cnt": post_load_cnt, "difference": diff}
