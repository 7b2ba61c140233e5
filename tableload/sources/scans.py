"""Reading deliveries: one scan for a whole batch, keeping each row's origin.

* :func:`read_source` reads a path in any registered format with reader
  options (flat or nested under ``options``).
* :func:`read_deliveries` reads a list of entries of one landing folder in
  a single scan and tags each row with ``source_file``, the entry's base
  name (a folder delivery without its trailing '/').  Spark packs all files
  into one set of tasks, instead of a scan and a write per file.
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.errors import FormatUnavailable
from tableload.sources.listing import LOCAL_FS_OPTIONS, glob_escape, qualified

# Formats whose files carry their own schema.
SELF_DESCRIBING = ("parquet", "orc")


def reader_options(options: dict | None) -> dict:
    """Reader options plus, for local files, the raw local file system.

    Raw local access skips checksum side files, which Hadoop cannot name
    when a delivery name holds ':'.  Other schemes may lead to local files, too.
    """
    return {**LOCAL_FS_OPTIONS, **(options or {})}


def read_source(
    spark: SparkSession,
    fmt: str,
    path: str | list[str],
    options: dict | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """``spark.read.format(fmt).options(...).load(path)``, optionally with a schema."""
    r = spark.read.format(fmt).options(**reader_options(options))
    if schema is not None:
        r = r.schema(schema)
    try:
        return r.load(path)
    except (AnalysisException, Py4JJavaError) as exc:
        if "DATA_SOURCE_NOT_FOUND" in str(exc):
            raise FormatUnavailable(f"no reader for format {fmt!r}") from exc
        raise


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"
_lock = Lock()
_users: list[dict[str, str]] = []


@contextmanager
def many_small_files(spark: SparkSession):
    """Let Spark list many files with a few tasks per core, and read hundreds in one task.

    It starts up to 10,000 tasks for listing otherwise, each for a handful of files, and
    counts every file as 4 MB when it deals them to tasks, so that a task reads 32 files
    and writes a file of its own for them. Opening one takes about as long as reading
    256 KB. The last of several users at the same time restores the settings.
    """
    with _lock:
        _users.append(_users[0] if _users else {key: spark.conf.get(key) for key in (LISTING_TASKS, OPEN_COST)})
        spark.conf.set(LISTING_TASKS, str(min(int(_users[0][LISTING_TASKS]), 4 * spark.sparkContext.defaultParallelism)))
        spark.conf.set(OPEN_COST, "256KB")
    try:
        yield
    finally:
        with _lock:
            before = _users.pop()
            if not _users:
                for key, value in before.items():
                    spark.conf.set(key, value)


def path_below(root_uri: str) -> Column:
    """A scanned file's path below ``root_uri``.

    Spark reports paths percent-encoded, so the path is decoded before the
    root, which is not encoded, is cut off.  This runs for every row, so paths
    without an encoded character are left as they are.
    """
    given = F.col("_metadata.file_path")
    path = F.when(given.contains("%"), F.url_decode(F.replace(given, F.lit("+"), F.lit("%2B")))).otherwise(given)
    root = re.sub("^file:/+", "file:/", root_uri.rstrip("/"))
    below = F.substring(path, len(root) + 2, 1 << 30)
    if root.startswith("file:/"):
        # Local paths come with one slash after the scheme, or with three.
        below = F.when(given.startswith("file:///"), F.substring(path, len(root) + 4, 1 << 30)).otherwise(below)
    return below


def entry_name_from_file_path(root_uri: str) -> Column:
    """Base name of the entry (below ``root_uri``) a scanned file belongs to."""
    return F.split(path_below(root_uri), "/", 2)[0]


def entry_of_file(root_uri: str) -> Column:
    """The listing name of the entry a scanned file belongs to.

    A file directly under the root is its own entry; a file deeper down
    belongs to the folder entry of its first path segment, whose listing
    name ends in '/'.  Filters on this column prune files before they are
    opened, since it depends only on the file's path.
    """
    rel = path_below(root_uri)
    return F.concat(F.split(rel, "/", 2)[0], F.when(rel.contains("/"), F.lit("/")).otherwise(F.lit("")))


def folder_columns(path: str) -> list[str]:
    """The columns that the subfolders of a file's path below its entry name."""
    return [part.split("=", 1)[0] for part in path.split("/")[:-1] if "=" in part]


def folder_value(root_uri: str, column: str) -> Column:
    """A column's value from the subfolder ``column=value``, as its exact text.

    Characters that folder names can't hold are escaped in them and restored here. An
    empty value and the name that Spark gives to nulls are null.
    """
    stored = F.regexp_extract(path_below(root_uri), rf"/\Q{column}\E=([^/]*)/", 1)
    text = F.coalesce(F.try_url_decode(F.replace(stored, F.lit("+"), F.lit("%2B"))), stored)
    return F.when(~stored.isin("", "__HIVE_DEFAULT_PARTITION__"), text)


def with_origin(df: DataFrame, root_uri: str, columns: list[str]) -> DataFrame:
    """Add the columns kept in subfolders' names, and each row's entry as ``source_file``."""
    kept = {column: folder_value(root_uri, column) for column in columns}
    return df.withColumns({**kept, "source_file": entry_name_from_file_path(root_uri)})


def read_deliveries(
    spark: SparkSession,
    fmt: str,
    folder: str,
    names: list[str],
    options: dict | None = None,
    schema: T.StructType | str | None = None,
    columns_in_folders: list[str] | None = None,
) -> DataFrame:
    """Read the given entries of ``folder`` in one scan, adding ``source_file``."""
    base = folder.rstrip("/")
    paths = [glob_escape(f"{base}/{n.rstrip('/')}") for n in names]
    if columns_in_folders:
        options = {**(options or {}), "recursiveFileLookup": "true"}
    with many_small_files(spark):
        df = read_source(spark, fmt, paths, options, schema)
    return with_origin(df, qualified(spark, base), columns_in_folders or [])
