"""One-level listing of a landing folder, as a DataFrame.

Each entry gets ``path``, ``name`` (a folder's name ends in '/'), ``size``
and ``modified_at``, the shape of a file-system ``ls``.  The listing is
metadata only: no file is opened.  Hidden entries (``_``/``.`` prefixes),
zero-byte files and side files are listed too, since selection by name must
see every entry; :func:`loadable` marks the ones a reader can open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
    ]
)

# Hadoop options that make the local file system skip checksum side files;
# without them, names holding ':' fail when the reader derives '.crc' paths.
LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


_FS_CACHE: dict = {}


def _filesystem(spark: SparkSession, hpath):
    """File system of ``hpath``; local paths get the raw (checksum-free) one,
    which lists side files as entries and accepts ':' in names.  One
    instance per session and file-system root is kept."""
    uri = hpath.toUri()
    key = (id(spark._jsc), uri.getScheme(), uri.getAuthority())
    fs = _FS_CACHE.get(key)
    if fs is None:
        jvm = spark._jvm
        conf = jvm.org.apache.hadoop.conf.Configuration(spark._jsc.hadoopConfiguration())
        for k, v in LOCAL_FS_OPTIONS.items():
            conf.set(k, v)
        fs = hpath.getFileSystem(conf)
        _FS_CACHE[key] = fs
    return fs


def filesystem(spark: SparkSession, path: str):
    """``(hadoop Path, FileSystem)`` for ``path``."""
    hp = _hadoop_path(spark, path)
    return hp, _filesystem(spark, hp)


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI string of ``path`` (``file:/...``, ``hdfs://...``)."""
    hp = _hadoop_path(spark, path)
    fs = _filesystem(spark, hp)
    return hp.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def arrow_filesystem(uri: str):
    """Arrow's file system for ``uri``, and the path in it."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def _list_with_arrow(batches):
    """Task body: list each folder of the batch with Arrow's file systems."""
    import pandas as pd
    import pyarrow.fs as pafs

    for pdf in batches:
        out = []
        for base, uri in zip(pdf["base"], pdf["uri"]):
            fs, root = arrow_filesystem(uri)
            info = fs.get_file_info(root)
            if info.type != pafs.FileType.Directory:
                continue
            for e in fs.get_file_info(pafs.FileSelector(root)):
                is_dir = e.type == pafs.FileType.Directory
                name = e.base_name + ("/" if is_dir else "")
                size = 0 if is_dir else int(e.size or 0)
                out.append((f"{base}/{name}", name, size, pd.Timestamp(e.mtime).tz_convert("UTC")))
        yield pd.DataFrame(out, columns=["path", "name", "size", "modified_at"])


def _list_with_hadoop(spark: SparkSession, path: str) -> DataFrame:
    hp = _hadoop_path(spark, path)
    fs = _filesystem(spark, hp)
    rows = []
    if fs.exists(hp):
        base = path.rstrip("/")
        for st in fs.listStatus(hp):
            name = st.getPath().getName()
            if st.isDirectory():
                name += "/"
                size = 0
            else:
                size = int(st.getLen())
            modified = dt.datetime.fromtimestamp(
                st.getModificationTime() / 1000.0, tz=dt.timezone.utc
            )
            rows.append((f"{base}/{name}", name, size, modified))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def arrow_can_open(uri: str) -> bool:
    try:
        arrow_filesystem(uri)
        return True
    except Exception:
        return False


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """List ``path`` one level deep.  A missing folder lists as empty.

    ``path`` in the output is ``<path as given>/<name>`` so that it compares
    with configured source paths as text.  The listing runs inside a task
    with Arrow's file systems, so entries never cross to the driver one by
    one; storage Arrow cannot open is listed through Hadoop on the driver.
    """
    base = path.rstrip("/")
    uri = qualified(spark, base)
    if not arrow_can_open(uri):
        return _list_with_hadoop(spark, path)
    seed = spark.createDataFrame([(base, uri)], "base string, uri string")
    return seed.mapInPandas(_list_with_arrow, LISTING_SCHEMA)


def is_hidden(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def loadable(name: Column, size: Column) -> Column:
    """Entries a file reader can open: not hidden, and not a zero-byte file."""
    is_folder = name.endswith("/")
    return ~is_hidden(name) & (is_folder | (size > 0))


def glob_escape(path: str) -> str:
    """Escape Hadoop glob characters so a path is read literally."""
    out = []
    for ch in path:
        if ch in "[]{}*?\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)
