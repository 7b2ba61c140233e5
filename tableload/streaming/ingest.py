"""Load a landing folder as a file stream into the target table.

The stream reads the folder with a fixed schema (no inference) and applies
the configured transforms as streaming column expressions.  Each
micro-batch is then written like a batch load: checked for drift against
the target and staged with its rows counted as they are read.  Notes beside
the checkpoint say which batches are staged and which have landed, so a
batch stopped at any point is finished by the next run and lands once.

The checkpoint remembers which files the stream has seen, so a restart
reads only new files, whatever their names; unlike the incremental batch
loader it also loads late files named below the mark.  ``availableNow``
processes everything present, then stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tableload.config import JobConfig
from tableload.errors import CountDifference
from tableload.operators.layouts import compare_schemas
from tableload.operators.transforms import apply_transforms
from tableload.plans.job import as_config, raise_drift, target_ref
from tableload.plans.sinks import (
    count_reads,
    move_files,
    partition_columns,
    require_database,
    rows_for,
    table_exists,
    table_format,
    table_location,
)
from tableload.sources.listing import filesystem, qualified
from tableload.sources.scans import entry_name_from_file_path, many_small_files, reader_options


def stream_frame(
    spark: SparkSession,
    cfg: JobConfig,
    schema: T.StructType | str,
    keep_source_file: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The transformed streaming DataFrame of a config's landing folder."""
    opts = reader_options(cfg.read_options)
    opts.update({"recursiveFileLookup": "true", "maxFileAge": "36500d"})
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    df = spark.readStream.format(cfg.src_format).schema(schema).options(**opts).load(cfg.src_path)
    if keep_source_file:
        root_uri = qualified(spark, cfg.src_path.rstrip("/"))
        df = df.withColumn("source_file", entry_name_from_file_path(root_uri))
    return apply_transforms(df, cfg.transforms)


def _batch_writer(cfg: JobConfig, journal: str):
    """The function that writes one batch, taking up again what a stop interrupted.

    The batch is first written to a folder of its own, in the target's format and
    partitions. A note then names that folder, its files are moved into the target one
    by one, and a last note says that the batch has landed.
    """
    target = target_ref(cfg)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged, landed = (f"{journal}/{batch_id}.{state}" for state in ("staged", "landed"))
        if read_note(spark, landed) is not None:
            return
        if not table_exists(spark, target):
            empty = spark.createDataFrame([], batch.schema).write.format(cfg.write_format or "parquet")
            if cfg.tgt_table_type == "external":
                empty = empty.option("path", cfg.tgt_location)
            empty.saveAsTable(target.name)
        partitions = partition_columns(spark, target)
        folder = read_note(spark, staged)
        if folder is None:
            folder = f"{journal}/batch-{batch_id}-{uuid.uuid4().hex}"
            _stage(batch, batch_id, folder, partitions)
            write_note(spark, staged, folder)
        move_files(spark, folder, table_location(spark, target))
        if partitions:
            spark.sql(f"ALTER TABLE {target.name} RECOVER PARTITIONS")
        spark.sql(f"REFRESH TABLE {target.name}")
        write_note(spark, landed, "")

    def _stage(batch: DataFrame, batch_id: int, folder: str, partitions: list[str]) -> None:
        spark = batch.sparkSession
        if not cfg.overwrite_schema:
            raise_drift(
                compare_schemas(batch.schema, spark.table(target.name).schema, unordered=partitions),
                f"stream batch {batch_id} against {target.name}",
            )
        counted, observed = count_reads(batch)
        rows = rows_for(counted, target)
        fmt = table_format(spark, target)
        rows.write.format(fmt).partitionBy(*partitions).save(folder)
        written = spark.read.format(fmt).schema(rows.schema).load(folder).count()
        read = int(observed.get["rows"])
        if read != written:
            raise CountDifference(read - written, read, written)

    return write_batch


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    place, fs = filesystem(spark, path)
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only when it is complete."""
    place, fs = filesystem(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, place):
        raise RuntimeError(f"could not write {path}")


def start_stream(
    spark: SparkSession,
    config: JobConfig | dict | str,
    schema: T.StructType | str,
    checkpoint_location: str,
    *,
    available_now: bool = True,
    keep_source_file: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream of one config into its target table."""
    cfg = as_config(config)
    require_database(spark, target_ref(cfg))
    df = stream_frame(spark, cfg, schema, keep_source_file, max_files_per_trigger)
    journal = f"{checkpoint_location.rstrip('/')}/loaded"
    writer = df.writeStream.foreachBatch(_batch_writer(cfg, journal)).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_once(
    spark: SparkSession,
    config: JobConfig | dict | str,
    schema: T.StructType | str,
    checkpoint_location: str,
    **kwargs,
) -> dict:
    """Run the stream until it has caught up with the folder, then stop."""
    with many_small_files(spark):
        q = start_stream(spark, config, schema, checkpoint_location, available_now=True, **kwargs)
        q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    progress = q.recentProgress
    return {
        "batches": len(progress),
        "rows": sum(int(p.get("numInputRows", 0)) for p in progress) if progress else 0,
    }
