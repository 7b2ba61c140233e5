"""Layouts that only Spark can type, partitions, and runs that were stopped midway.

All deliveries are made-up rows written by the tests.
"""

import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.orc as orc
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from test_job import log_rows, make_job, target_rows, write

from tableload.errors import ColumnAdded, ColumnChanged
from tableload.operators.versions import newest_versions
from tableload.plans.job import run_job
from tableload.plans.sinks import TableRef, move_files, rename_table
from tableload.streaming import stream_once

FIRST, SECOND = "t_2024-05-01T00:00:00.0000000Z", "t_2024-05-02T00:00:00.0000000Z"
SCHEMA = "id bigint, code string, day string"


def target_of(doc):
    return f"spark_catalog.{doc['loads']['tgt_schema']}.t"


def test_orc_timestamps_load(spark, workdir):
    land, doc = make_job(workdir, spark)
    doc["extracts"]["src_format"], doc["transforms"] = "orc", {}
    table = pa.table({"id": [1, 2], "at": pa.array([0, None], pa.timestamp("ns"))})
    orc.write_table(table, os.path.join(land, f"{FIRST}.orc"))
    assert run_job(spark, doc).rows_loaded == 2
    assert dict(spark.table(target_of(doc)).dtypes)["at"].startswith("timestamp")


def test_unsigned_and_nested_columns_load(spark, workdir):
    land, doc = make_job(workdir, spark)
    extra = {"many": pa.array([2**32 - 1], pa.uint32()), "deep": pa.array([{"a b": 1}])}
    write(land, f"{FIRST}.parquet", [(1, "a", "20240501")], extra)
    assert run_job(spark, doc).rows_loaded == 1
    row = spark.table(target_of(doc)).first()
    assert row["many"] == 2**32 - 1 and row["deep"]["a b"] == 1


def test_partition_column_in_the_middle_is_no_drift(spark, workdir):
    land, doc = make_job(workdir, spark)
    spark.sql(f"CREATE TABLE {target_of(doc)} ({SCHEMA}) USING orc PARTITIONED BY (code)")
    codes = ["007", "a/b", "Ä=%41", None]
    write(land, f"{FIRST}.parquet", [(i, code, "20240501") for i, code in enumerate(codes)])
    run_job(spark, doc)
    assert target_rows(spark, doc) == [(i, code, "2024-05-01") for i, code in enumerate(codes)]
    write(land, f"{SECOND}.parquet", [(9, "b", "20240502")], {"note": pa.array(["x"])})
    with pytest.raises(ColumnAdded):
        run_job(spark, doc)


def test_subfolders_of_a_delivery_hold_a_column(spark, workdir):
    land, doc = make_job(workdir, spark)
    spark.sql(f"CREATE TABLE {target_of(doc)} ({SCHEMA}) USING parquet")
    rows = [(i, code, "20240501") for i, code in enumerate(["007", "1.50", "a/b:c", "x+y %41", "é", None])]
    spark.createDataFrame(rows, SCHEMA).write.partitionBy("code").parquet(os.path.join(land, SECOND.replace(":", "-")))
    assert run_job(spark, doc).rows_loaded == 6
    assert target_rows(spark, doc) == [(i, code and code.replace(" ", ""), "2024-05-01") for i, code, _ in rows]
    assert log_rows(spark, doc) == [("T", SECOND.replace(":", "-") + "/", 6)]
    assert run_job(spark, doc).files_loaded == 0


def test_a_stream_lists_its_files_with_few_tasks(spark, workdir, monkeypatch):
    land, doc = make_job(workdir, spark)
    write(land, f"{FIRST}.parquet", [(1, "a", "20240501")])
    setting, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    before = spark.conf.get(setting)

    def move(session, source, target):
        seen.append(int(spark.conf.get(setting)))
        move_files(session, source, target)

    monkeypatch.setattr("tableload.streaming.ingest.move_files", move)
    assert stream_once(spark, doc, SCHEMA, os.path.join(workdir, "checkpoint"))["rows"] == 1
    assert seen == [4 * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(setting) == before


def test_reordered_text_columns_are_refused(spark, workdir):
    land, doc = make_job(workdir, spark)
    doc["extracts"].update(src_format="csv", read_options={"sep": ";", "header": "true"})
    doc["transforms"] = {}
    spark.sql(f"CREATE TABLE {target_of(doc)} ({SCHEMA}) USING parquet")
    for name, text in ((FIRST, "id;code;day\n1;a;x\n"), (SECOND, "id;day;code\n2;x;b\n")):
        with open(os.path.join(land, f"{name}.csv"), "w") as file:
            file.write(text)
    with pytest.raises(ColumnChanged):
        run_job(spark, doc)
    os.rename(os.path.join(land, f"{SECOND}.csv"), os.path.join(workdir, "refused.csv"))
    run_job(spark, doc)
    assert target_rows(spark, doc) == [(1, "a", "x")]


@pytest.mark.parametrize("moved_first", [0, 1, 9])
def test_stopped_stream_batch_lands_once(spark, workdir, monkeypatch, moved_first):
    land, doc = make_job(workdir, spark)
    spark.sql(f"CREATE TABLE {target_of(doc)} ({SCHEMA}) USING parquet PARTITIONED BY (day)")
    write(land, f"{FIRST}.parquet", [(i, "a", f"2024050{i}") for i in range(1, 5)])
    checkpoint = os.path.join(workdir, "checkpoint")

    def stop(spark, source, target):
        found = [os.path.join(d, f) for d, _, files in os.walk(source) for f in files if f.startswith("part-")]
        for path in found[:moved_first]:
            place = os.path.join(target.removeprefix("file:"), os.path.relpath(path, source))
            os.makedirs(os.path.dirname(place), exist_ok=True)
            os.rename(path, place)
        raise InterruptedError("stopped")

    monkeypatch.setattr("tableload.streaming.ingest.move_files", stop)
    with pytest.raises(StreamingQueryException):
        stream_once(spark, doc, SCHEMA, checkpoint)
    monkeypatch.undo()
    for _ in range(2):
        stream_once(spark, doc, SCHEMA, checkpoint)
    assert target_rows(spark, doc) == [(i, "a", f"2024-05-0{i}") for i in range(1, 5)]


def test_move_skips_hidden_files_and_can_be_repeated(spark, workdir):
    source, target = f"{workdir}/a", f"{workdir}/b"
    os.makedirs(f"{source}/k=1")
    for name in ("x", "k=1/y", "_SUCCESS", ".x.crc"):
        open(f"{source}/{name}", "w").close()
    for _ in range(2):
        move_files(spark, source, target)
    assert sorted(os.path.relpath(os.path.join(d, f), target) for d, _, files in os.walk(target) for f in files) == ["k=1/y", "x"]


@pytest.mark.parametrize("new_rows_left", [True, False])
def test_overwrite_stopped_between_renames_is_finished(spark, workdir, new_rows_left):
    land, doc = make_job(workdir, spark, load_params={"mode": "overwrite", "format": "parquet"})
    write(land, f"{FIRST}.parquet", [(1, "a", "20240501")])
    run_job(spark, doc)
    table = TableRef("spark_catalog", doc["loads"]["tgt_schema"], "t")
    rename_table(spark, table, table.sibling("t__replaced_0123"))
    if new_rows_left:
        spark.createDataFrame([(2, "b", "2024-05-02")], SCHEMA).write.saveAsTable(table.sibling("t__staging_0123").name)
    run_job(spark, doc)
    assert target_rows(spark, doc) == [(2, "b", "2024-05-02") if new_rows_left else (1, "a", "2024-05-01")]


def test_failed_rename_brings_the_old_table_back(spark, workdir, monkeypatch):
    import tableload.plans.sinks as sinks

    land, doc = make_job(workdir, spark, load_params={"mode": "overwrite", "format": "parquet"})
    write(land, f"{FIRST}.parquet", [(1, "a", "20240501")])
    run_job(spark, doc)
    write(land, f"{SECOND}.parquet", [(2, "b", "20240502")])

    def fail_for_new_rows(spark, old, new):
        if sinks.STAGING in old.table:
            raise InterruptedError("stopped")
        rename_table(spark, old, new)

    monkeypatch.setattr(sinks, "rename_table", fail_for_new_rows)
    with pytest.raises(InterruptedError):
        run_job(spark, doc)
    assert target_rows(spark, doc) == [(1, "a", "2024-05-01")] and len(log_rows(spark, doc)) == 1


APPEND = """
import sys
from pyspark.sql import SparkSession
from tableload.plans.sinks import TableRef, add_file
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", sys.argv[1] + "/own" + sys.argv[2]).getOrCreate()
spark.sql(f"CREATE TABLE log (writer INT, n INT) USING parquet LOCATION '{sys.argv[1]}/log'")
for n in range(8):
    add_file(spark.createDataFrame([(int(sys.argv[2]), n)], "writer int, n int"), TableRef("", "default", "log"))
"""


def test_processes_append_to_one_log_at_the_same_time(spark, workdir):
    os.makedirs(f"{workdir}/log")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    started = [
        subprocess.Popen([sys.executable, "-c", APPEND, workdir, str(i)], cwd=workdir, env={**os.environ, "PYTHONPATH": root})
        for i in range(2)
    ]
    assert [p.wait(timeout=300) for p in started] == [0, 0]
    rows = spark.read.parquet(f"{workdir}/log").collect()
    assert sorted(map(tuple, rows)) == [(i, n) for i in range(2) for n in range(8)]


def test_repair_without_a_log_loads_everything_below_the_mark(spark, workdir):
    land, doc = make_job(workdir, spark)
    write(land, "t_2022-05-01T00:00:00.0000000Z.parquet", [(1, "a", "20220501")])
    assert run_job(spark, doc, repair_skipped=True).rows_loaded == 1


def test_newest_versions_replace_older_ones(spark):
    rows = [("a", 1, "f1", "x"), ("a", 1, "f2", "y"), ("a", 1, "f2", "y"), ("a", 1, "f2", None), ("A", 1, "f1", "x"),
            (None, 1, "f1", "x"), (None, 1, "f1", "x"), ("a", None, "f1", "x"), ("b", 2, "f1", "x")]
    table = spark.createDataFrame(rows, "doc string, line int, file string, value string")
    found = newest_versions(table, ["doc", "line"], "file").select(F.struct("*")).collect()
    assert sorted((tuple(r[0]) for r in found), key=repr) == sorted(rows[3:] + rows[2:3], key=repr)
