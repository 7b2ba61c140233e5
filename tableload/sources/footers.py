"""Stored layouts of many files: which columns each file has, and how many rows.

One job opens every file's footer, or a text file's header line, with Arrow and reports
it as it is stored. Most batches have one or two distinct layouts; Spark's own reader
then looks at one file of each, so column types are those the batch is read with,
whatever the format. Where Arrow can't open the storage, Spark reads the files and Arrow
sees their bytes; text files and very large ones are left to Spark's reader alone.

A folder delivery counts as one entry. Columns kept in its subfolders' names, as in
``company_code=007/``, belong to its layout and are always text.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.operators.joins import join_lookup
from tableload.sources.listing import arrow_can_open, arrow_filesystem, glob_escape, qualified
from tableload.sources.scans import SELF_DESCRIBING, entry_of_file, folder_columns, path_below, read_source

SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
#: Bytes up to which a file that only Spark can open is read whole to see its footer.
READ_WHOLE = 256 << 20
STORED = "name string, layout string, sample string, num_rows bigint"


@dataclass
class StoredLayout:
    """The columns of some files of a batch, and the least name among these files."""

    first_name: str
    schema: T.StructType
    folder_columns: list[str]

    @property
    def columns(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(c, T.StringType()) for c in self.folder_columns])


def _data_files(fs, path: str) -> list[str]:
    """The data files of an entry, relative to it; just '' for a file."""
    import pyarrow.fs as pafs

    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return [""]
    found = fs.get_file_info(pafs.FileSelector(path, recursive=True))
    below = [(posixpath.relpath(i.path, path), i) for i in found if i.type == pafs.FileType.File and i.size > 0]
    files = sorted(p for p, _ in below if not any(part.startswith(("_", ".")) for part in p.split("/")))
    if not files:
        raise FileNotFoundError(f"no data file in {path}")
    return files


def _stored(fs, path: str, fmt: str) -> tuple[str, int | None]:
    """A file's layout as it is stored, and its rows if the file tells."""
    if fmt == "csv":
        with fs.open_input_stream(path) as stream:
            head = b""
            while b"\n" not in head and (more := stream.read(1 << 16)):
                head += more
        return head.split(b"\n", 1)[0].rstrip(b"\r").decode("latin-1"), None
    with fs.open_input_file(path) as file:
        return _from_footer(file, fmt)


def _from_footer(file, fmt: str) -> tuple[str, int]:
    if fmt == "orc":
        import pyarrow.orc as orc

        stored = orc.ORCFile(file)
        return str(stored.schema.remove_metadata()), stored.nrows
    import pyarrow.parquet as pq

    meta = pq.read_metadata(file)
    spark_schema = (meta.metadata or {}).get(SPARK_SCHEMA_KEY, b"").decode()
    return f"{meta.schema}{spark_schema}".split("\n", 1)[-1], meta.num_rows


def _from_content(fmt: str):
    """A column function: the layout and rows of a file whose bytes Spark has read."""

    def look(content: bytes) -> tuple[str, int]:
        import pyarrow as pa

        return _from_footer(pa.BufferReader(content), fmt)

    return F.udf(look, "layout string, num_rows bigint")


def _read_stored(fmt: str):
    def run(batches):
        for batch in batches:
            out = []
            for name, uri in zip(batch["name"], batch["path"]):
                fs, path = arrow_filesystem(uri)
                for below in _data_files(fs, path):
                    layout, rows = _stored(fs, posixpath.join(path, below) if below else path, fmt)
                    out.append((name, f"{folder_columns(below)}{layout}", below, rows))
            yield pd.DataFrame(out, columns=["name", "layout", "sample", "num_rows"]).astype({"num_rows": "Int64"})

    return run


def stored_files(spark: SparkSession, fmt: str, folder: str, entries: DataFrame, options: dict) -> DataFrame:
    """``name, layout, sample, num_rows`` for each data file of the entries.

    ``layout`` is equal for files stored alike, ``sample`` the file's path below its entry
    and ``num_rows`` null where only a scan can tell.
    """
    base = qualified(spark, folder.rstrip("/"))
    if arrow_can_open(base):
        paths = entries.select("name", F.concat(F.lit(base + "/"), F.regexp_replace("name", "/$", "")).alias("path"))
        parts = max(1, spark.sparkContext.defaultParallelism * 2)
        return paths.repartition(parts).mapInPandas(_read_stored(fmt), STORED)
    listed = read_source(spark, "binaryFile", glob_escape(base), {"recursiveFileLookup": "true"}).where("length > 0")
    below = F.regexp_extract(path_below(base), "^[^/]*/(.*)$", 1)
    place = [entry_of_file(base).alias("name"), below.alias("sample")]
    whole = F.col("length") <= (READ_WHOLE if fmt in SELF_DESCRIBING else 0)
    names = entries.select("name")

    def look(row) -> tuple:
        schema = _schema_of(spark, fmt, base, row["name"], row["sample"], options)
        return row["name"], f"{folder_columns(row['sample'])}{schema.json()}", row["sample"], None

    others = listed.where(~whole).select(*place).join(names, "name", "left_semi")
    with ThreadPoolExecutor(16) as pool:
        looked_at = spark.createDataFrame(list(pool.map(look, others.toLocalIterator())), STORED)
    if fmt not in SELF_DESCRIBING:
        return looked_at
    folders = F.udf(lambda sample: str(folder_columns(sample)), "string")
    found = (
        join_lookup(listed.where(whole).select(*place, "content"), names, "name", "left_semi")
        .select("name", "sample", _from_content(fmt)("content").alias("stored"))
        .select("name", F.concat(folders("sample"), "stored.layout").alias("layout"), "sample", "stored.num_rows")
    )
    return found.unionByName(looked_at)


def _schema_of(spark: SparkSession, fmt: str, base: str, name: str, sample: str, options: dict) -> T.StructType:
    path = f"{base}/{name.rstrip('/')}" + (f"/{sample}" if sample else "")
    alone = {**options, "recursiveFileLookup": "true"}
    if fmt == "csv":
        alone["inferSchema"] = "false"
    return read_source(spark, fmt, glob_escape(path), alone).schema


def distinct_layouts(spark: SparkSession, fmt: str, folder: str, files: DataFrame, options: dict) -> list[StoredLayout]:
    """The different layouts among ``stored_files``, in order of the first file's name."""
    base = qualified(spark, folder.rstrip("/"))
    firsts = files.groupBy("layout").agg(F.min(F.struct("name", "sample")).alias("first")).select("first.*").collect()
    return [
        StoredLayout(name, _schema_of(spark, fmt, base, name, sample, options), folder_columns(sample))
        for name, sample in sorted(map(tuple, firsts))
    ]
