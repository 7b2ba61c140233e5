"""The loader end to end on small landing folders built by the tests.

The deliveries are made-up rows written as Parquet files named like real
deliveries (colons in the time, a re-sent copy, a stray upload, a folder
delivery, hidden and zero-byte entries).
"""

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableload.errors import (
    BadSourcePath,
    ColumnAdded,
    CountDifference,
    DatabaseMissing,
    TableExists,
)
from tableload.plans.job import run_job
from tableload.streaming import stream_once


def write(folder, name, rows, extra=None):
    cols = {
        "id": pa.array([r[0] for r in rows], pa.int64()),
        "code": pa.array([r[1] for r in rows], pa.string()),
        "day": pa.array([r[2] for r in rows], pa.string()),
    }
    if extra:
        cols.update(extra)
    table = pa.table(cols)
    path = os.path.join(folder, name)
    if name.endswith("/"):
        os.makedirs(path, exist_ok=True)
        pq.write_table(table, os.path.join(path, "part-0.parquet"))
    else:
        pq.write_table(table, path)


def make_job(workdir, spark, **loads):
    tag = uuid.uuid4().hex[:8]
    land = os.path.join(workdir, "landing", "t")
    os.makedirs(land, exist_ok=True)
    db, ops = f"bronze_{tag}", f"ops_{tag}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{workdir}/wh/{db}.db'")
    spark.sql(f"CREATE DATABASE {ops} LOCATION '{workdir}/wh/{ops}.db'")
    doc = {
        "extracts": {
            "src_table": "t", "src_format": "parquet", "src_path": land,
            "read_max": "false", "read_after_checkpoint": "true", "read_options": {"options": {}},
            "checkpoint_info": {"catalog": "spark_catalog", "schema": ops, "table": "ingestion_log",
                                "file_field": "file_name", "table_field": "table_name"},
        },
        "transforms": {
            "standardize_date": {"func_location": "", "Column_List": ["day"],
                                 "params": {"dt_src_format": "yyyyMMdd", "dt_target_format": ""}},
            "remove_spaces": {"func_location": "", "Column_List": ["code"]},
        },
        "loads": {"tgt_catalog": "spark_catalog", "tgt_schema": db, "tgt_table": "t",
                  "tgt_table_type": "managed", "tgt_location": "",
                  "load_params": {"mode": "append", "format": "parquet"}},
    }
    doc["loads"].update(loads)
    return land, doc


def target_rows(spark, doc):
    name = f"spark_catalog.{doc['loads']['tgt_schema']}.t"
    return sorted(tuple(r) for r in spark.table(name).select("id", "code", "day").collect())


def log_rows(spark, doc):
    name = f"spark_catalog.{doc['extracts']['checkpoint_info']['schema']}.ingestion_log"
    return sorted((r["table_name"], r["file_name"], r["row_count"]) for r in spark.table(name).collect())


def test_incremental_runs_and_log(spark, workdir):
    land, doc = make_job(workdir, spark)
    write(land, "t_2022-12-31T00:00:00.0000000Z.parquet", [(0, "x", "20221231")])
    write(land, "t_2024-01-01T00:00:00.0000000Z.parquet", [(1, " a b ", "20240101"), (1, " a b ", "20240101")])
    write(land, "t_2024-01-02T00:00:00.0000000Z (1).parquet", [(2, "c", "20240230")])
    write(land, "t_2024-01-03T00:00:00.0000000Z/", [(3, "d", None)])
    write(land, "t_2024-01-04T00:00:00.0000000Z.parquet", [])
    open(os.path.join(land, "t_2024-01-05T00:00:00.0000000Z.parquet"), "wb").close()
    open(os.path.join(land, "_tmp_1"), "wb").write(b"junk")
    open(os.path.join(land, ".t_2024-01-01T00:00:00.0000000Z.parquet.crc"), "wb").write(b"junk")
    res = run_job(spark, doc)
    assert res.files_loaded == 4 and res.rows_loaded == 4
    assert target_rows(spark, doc) == [(1, "ab", "2024-01-01"), (1, "ab", "2024-01-01"), (2, "c", None), (3, "d", None)]
    assert log_rows(spark, doc) == [
        ("T", "t_2024-01-01T00:00:00.0000000Z.parquet", 2),
        ("T", "t_2024-01-02T00:00:00.0000000Z (1).parquet", 1),
        ("T", "t_2024-01-03T00:00:00.0000000Z/", 1),
        ("T", "t_2024-01-04T00:00:00.0000000Z.parquet", 0),
    ]
    # Nothing new: a rerun loads nothing.
    assert run_job(spark, doc).files_loaded == 0
    # A late file named below the mark is skipped for good; a new one loads.
    write(land, "t_2024-01-02T12:00:00.0000000Z.parquet", [(9, "late", "20240102")])
    write(land, "t_2024-02-01T00:00:00.0000000Z.parquet", [(5, "e", "20240201")])
    res = run_job(spark, doc)
    assert res.files_loaded == 1 and res.mark == "t_2024-02-01T00:00:00.0000000Z.parquet"
    assert (9, "late", "2024-01-02") not in target_rows(spark, doc)
    # The repair run picks up the skipped files (the late one and the one
    # stamped before the default mark) without moving the mark.
    res = run_job(spark, doc, repair_skipped=True)
    assert res.loaded_files == [
        "t_2022-12-31T00:00:00.0000000Z.parquet",
        "t_2024-01-02T12:00:00.0000000Z.parquet",
    ]
    assert (9, "late", "2024-01-02") in target_rows(spark, doc)
    assert run_job(spark, doc, repair_skipped=True).files_loaded == 0


def test_drift_rejected_before_any_write(spark, workdir):
    land, doc = make_job(workdir, spark)
    write(land, "t_2024-01-01T00:00:00Z.parquet", [(1, "a", "20240101")])
    run_job(spark, doc)
    write(land, "t_2024-01-02T00:00:00Z.parquet", [(2, "b", "20240102")])
    write(land, "t_2024-01-03T00:00:00Z.parquet", [(3, "c", "20240103")], extra={"note": pa.array(["n"])})
    before = target_rows(spark, doc), log_rows(spark, doc)
    with pytest.raises(ColumnAdded):
        run_job(spark, doc)
    assert (target_rows(spark, doc), log_rows(spark, doc)) == before


def test_save_modes(spark, workdir):
    land, doc = make_job(workdir, spark, load_params={"mode": "overwrite", "format": "parquet"})
    write(land, "t_2024-01-01T00:00:00Z.parquet", [(1, "a", "20240101")])
    write(land, "t_2024-01-02T00:00:00Z.parquet", [(2, "b", "20240102"), (3, "c", "20240102")])
    run_job(spark, doc)
    assert target_rows(spark, doc) == [(2, "b", "2024-01-02"), (3, "c", "2024-01-02")]
    assert len(log_rows(spark, doc)) == 2
    doc["loads"]["load_params"]["mode"] = "errorifexists"
    write(land, "t_2024-01-03T00:00:00Z.parquet", [(4, "d", "20240103")])
    with pytest.raises(TableExists):
        run_job(spark, doc)
    doc["loads"]["load_params"]["mode"] = "ignore"
    assert run_job(spark, doc).files_loaded == 0
    assert len(log_rows(spark, doc)) == 2


def test_failed_overwrite_keeps_old_rows(spark, workdir):
    land, doc = make_job(workdir, spark, load_params={"mode": "overwrite", "format": "parquet"})
    write(land, "t_2024-01-01T00:00:00Z.parquet", [(1, "a", "20240101")])
    run_job(spark, doc)
    with open(os.path.join(land, "t_2024-01-02T00:00:00Z.parquet"), "wb") as fh:
        fh.write(b"this is not parquet" * 10)  # made-up corrupt delivery
    with pytest.raises(Exception):
        run_job(spark, doc)
    assert target_rows(spark, doc) == [(1, "a", "2024-01-01")]


def test_errors(spark, workdir):
    land, doc = make_job(workdir, spark, tgt_schema="no_such_db_here")
    with pytest.raises(DatabaseMissing):
        run_job(spark, doc)
    land, doc = make_job(workdir, spark)
    doc["extracts"]["read_max"] = "true"
    with pytest.raises(BadSourcePath):
        run_job(spark, doc)


def test_count_difference_leaves_target_alone(spark, workdir, monkeypatch):
    import sys
    import types

    mod = types.ModuleType("lossy_udfs")

    def lose(df, columns, **params):
        return df.where(F.col("id") != 2)

    mod.lose = lose
    monkeypatch.setitem(sys.modules, "lossy_udfs", mod)
    land, doc = make_job(workdir, spark)
    doc["transforms"]["lose"] = {"func_location": "lossy_udfs:lose", "Column_List": []}
    write(land, "t_2024-01-01T00:00:00Z.parquet", [(1, "a", "20240101"), (2, "b", "20240101")])
    with pytest.raises(CountDifference):
        run_job(spark, doc)
    assert not spark.catalog.tableExists(f"spark_catalog.{doc['loads']['tgt_schema']}.t")


def test_restart_after_write_without_log(spark, workdir):
    land, doc = make_job(workdir, spark)
    write(land, "t_2024-01-01T00:00:00Z.parquet", [(1, "a", "20240101")])
    write(land, "t_2024-01-02T00:00:00Z.parquet", [(2, "b", "20240102")])
    tgt = f"spark_catalog.{doc['loads']['tgt_schema']}.t"
    spark.createDataFrame([(1, "a", "2024-01-01", "t_2024-01-01T00:00:00Z.parquet")],
                          "id bigint, code string, day string, source_file string").write.saveAsTable(tgt)
    run_job(spark, doc, keep_source_file=True)
    run_job(spark, doc, keep_source_file=True)
    assert sorted(r["id"] for r in spark.table(tgt).collect()) == [1, 2]
    assert len(log_rows(spark, doc)) == 2


def test_stream_restart_loads_each_file_once(spark, workdir):
    land, doc = make_job(workdir, spark)
    tgt = f"spark_catalog.{doc['loads']['tgt_schema']}.t"
    spark.createDataFrame([], "id bigint, code string, day string").write.saveAsTable(tgt)
    schema = "id bigint, code string, day string"
    ckpt = os.path.join(workdir, "ckpt")
    write(land, "t_2024-01-02T00:00:00Z.parquet", [(2, "b", "20240102")])
    stream_once(spark, doc, schema, ckpt)
    write(land, "t_2024-01-01T00:00:00Z.parquet", [(1, "a a", "20240101")])
    stream_once(spark, doc, schema, ckpt)
    assert stream_once(spark, doc, schema, ckpt)["rows"] == 0
    assert target_rows(spark, doc) == [(1, "aa", "2024-01-01"), (2, "b", "2024-01-02")]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_incremental_runs_equal_one_full_load(spark, run_sizes):
    """Deliveries split into runs in name order load the same rows as one load."""
    import tempfile

    workdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land, doc = make_job(workdir, spark)
    day = 1
    all_rows = []
    for size in run_sizes:
        for _ in range(size):
            rows = [(day * 10 + i, f" c{i} ", f"202401{day:02d}") for i in range(day % 3)]
            write(land, f"t_2024-01-{day:02d}T00:00:00.0000000Z.parquet", rows)
            all_rows += [(r[0], r[1].replace(" ", ""), f"2024-01-{day:02d}") for r in rows]
            day += 1
        run_job(spark, doc)
    assert target_rows(spark, doc) == sorted(all_rows)
    assert len(log_rows(spark, doc)) == day - 1


def test_snapshot_overwrite_replaces_with_the_whole_folder(spark, workdir):
    land, doc = make_job(workdir, spark, load_params={"mode": "overwrite", "format": "parquet"})
    doc["extracts"]["read_after_checkpoint"] = "false"
    write(land, "t_2024-01-01T00:00:00Z.parquet", [(1, "a", "20240101")])
    write(land, "t_2024-01-02T00:00:00Z/", [(2, "b", "20240102")])
    run_job(spark, doc)
    run_job(spark, doc)
    assert target_rows(spark, doc) == [(1, "a", "2024-01-01"), (2, "b", "2024-01-02")]
    doc["loads"]["load_params"]["mode"] = "append"
    run_job(spark, doc)
    assert len(target_rows(spark, doc)) == 4


def test_command_line(spark, workdir, capsys):
    import json

    from tableload.__main__ import main

    land, doc = make_job(workdir, spark)
    write(land, "t_2024-01-01T00:00:00Z.parquet", [(1, "a", "20240101")])
    path = os.path.join(workdir, "t.json")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    assert main([path]) == 0
    line = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert line["status"] == "succeeded" and line["files_loaded"] == 1
    assert main([os.path.join(workdir, "absent.json")]) == 1
    line = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert line["error"] == "config_missing"


def test_csv_and_json_sources(spark, workdir):
    """Formats without footers: rows are counted by a scan, the log still
    gets one row per file, and JSON reads with the target's schema."""
    land, doc = make_job(workdir, spark)
    doc["extracts"]["src_format"] = "CSV"
    doc["extracts"]["read_options"] = {"sep": ";", "header": "true"}
    doc["transforms"] = {"remove_spaces": {"func_location": "", "Column_List": ["code"]}}
    with open(os.path.join(land, "t_2024-01-01T00:00:00Z.csv"), "w") as fh:
        fh.write("id;code;day\n1; a ;20240101\n2;b;\n")
    with open(os.path.join(land, "t_2024-01-02T00:00:00Z.csv"), "w") as fh:
        fh.write("id;code;day\n")
    res = run_job(spark, doc)
    assert res.files_loaded == 2 and res.rows_loaded == 2
    assert sorted(r[2] for r in log_rows(spark, doc)) == [0, 2]
    tgt = f"spark_catalog.{doc['loads']['tgt_schema']}.t"
    assert sorted(tuple(r) for r in spark.table(tgt).collect()) == [("1", "a", "20240101"), ("2", "b", None)]

    land, doc = make_job(workdir + "/j", spark)
    doc["extracts"]["src_format"] = "json"
    doc["transforms"] = {}
    tgt = f"spark_catalog.{doc['loads']['tgt_schema']}.t"
    spark.createDataFrame([], "id bigint, code string, day string").write.saveAsTable(tgt)
    with open(os.path.join(land, "t_2024-01-01T00:00:00Z.json"), "w") as fh:
        fh.write('{"id": 1, "code": "x", "extra": true}\n{"id": 2}\n')
    res = run_job(spark, doc)
    assert res.rows_loaded == 2
    assert sorted((tuple(r) for r in spark.table(tgt).collect()), key=str) == [(1, "x", None), (2, None, None)]


def test_replayed_stream_batch_lands_once(spark, workdir):
    from tableload.config import JobConfig
    from tableload.streaming.ingest import _batch_writer

    land, doc = make_job(workdir, spark)
    cfg = JobConfig.from_dict(doc)
    write_batch = _batch_writer(cfg, os.path.join(workdir, "journal"))
    batch = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", None)], "id bigint, code string, day string")
    write_batch(batch, 0)
    write_batch(batch, 0)  # the same batch again, as after a restart
    write_batch(batch.limit(1), 1)
    assert target_rows(spark, doc) == [(1, "a", "2024-01-01"), (1, "a", "2024-01-01"), (2, "b", None)]


def test_name_ordering_against_the_default_mark(spark, workdir):
    """With an empty log the mark is t_2023-01-01T01:01:01.1644818Z; names
    compare by code points, not as times."""
    land, doc = make_job(workdir, spark)
    expected = {
        "t_2022-12-31T00-00-00Z.parquet": False,  # before the default mark
        "t_2023-01-01T01:01:01.1644818Z.parquet": True,  # longer than the mark
        "t_2023-01-01T01-59-00Z.parquet": False,  # '-' sorts below ':'
        "t_2024-01-01T00-00-00Z.parquet": True,
        "T_2024-01-01T00-00-00Z.parquet": False,  # upper case sorts first
        "zz_other.parquet": True,  # no prefix filter
    }
    for i, name in enumerate(expected):
        write(land, name, [(i, "x", "20240101")])
    open(os.path.join(land, "_SUCCESS"), "wb").close()
    res = run_job(spark, doc)
    assert sorted(res.loaded_files or [r[1] for r in log_rows(spark, doc)]) == sorted(
        n for n, ok in expected.items() if ok
    )
    assert res.mark == "zz_other.parquet"


OLD, NEW = "t_2022-05-01T00:00:00.0000000Z.parquet", "t_2024-05-01T00:00:00.0000000Z.parquet"


def test_new_target_takes_the_batch_layout(spark, workdir):
    land, doc = make_job(workdir, spark)
    write(land, OLD, [(1, "a", "20220501")])
    write(land, NEW, [(2, "b", "20240501")], extra={"note": pa.array(["x"])})
    run_job(spark, doc)
    table = spark.table(f"spark_catalog.{doc['loads']['tgt_schema']}.t")
    assert [(r["id"], r["note"]) for r in table.collect()] == [(2, "x")]


def test_landing_path_with_spaces(spark, workdir):
    land, doc = make_job(f"{workdir}/with space", spark)
    write(land, NEW, [(2, "b", "20240501")])
    assert run_job(spark, doc).rows_loaded == 1
    assert target_rows(spark, doc) == [(2, "b", "2024-05-01")]
    assert run_job(spark, doc).files_loaded == 0


def test_file_that_arrives_during_a_run_waits_for_the_next(spark, workdir, monkeypatch):
    import tableload.plans.job as job

    land, doc = make_job(workdir, spark)
    write(land, NEW, [(1, "a", "20240501")])
    audit = job.audit_layouts

    def audit_and_deliver(footers):
        found = audit(footers)
        for month in ("04", "06"):
            write(land, NEW.replace("-05-", f"-{month}-"), [(2, "b", "20240501")])
        return found

    monkeypatch.setattr(job, "audit_layouts", audit_and_deliver)
    assert run_job(spark, doc).rows_loaded == 1
    monkeypatch.undo()
    assert run_job(spark, doc).rows_loaded == 1  # the one named above the mark
    assert len(target_rows(spark, doc)) == 2 and len(log_rows(spark, doc)) == 2


def test_append_keeps_the_target_s_format_and_partitions(spark, workdir):
    land, doc = make_job(workdir, spark)
    name = f"spark_catalog.{doc['loads']['tgt_schema']}.t"
    spark.sql(f"CREATE TABLE {name} (id BIGINT, code STRING, day STRING) USING orc PARTITIONED BY (day)")
    write(land, NEW, [(1, "a", "20240501"), (2, "b", "20240502")])
    run_job(spark, doc)
    assert target_rows(spark, doc) == [(1, "a", "2024-05-01"), (2, "b", "2024-05-02")]
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2


def test_clone_has_the_columns_of_all_files(spark, workdir):
    from tableload.plans.job import deep_clone
    from tableload.plans.sinks import TableRef

    land, doc = make_job(workdir, spark)
    write(land, OLD, [(1, "a", "20220501")])
    write(land, NEW, [(2, "b", "20240501")], extra={"note": pa.array(["x"])})
    clone = TableRef("spark_catalog", doc["loads"]["tgt_schema"], "copy")
    assert deep_clone(spark, doc, clone) == 2
    assert {r["note"] for r in spark.table(clone.name).collect()} == {None, "x"}


def test_clone_passes_over_empty_files_but_not_damaged_ones(spark, workdir):
    from tableload.plans.job import deep_clone
    from tableload.plans.sinks import TableRef

    land, doc = make_job(workdir, spark)
    write(land, OLD, [(1, "a", "20220501")])
    open(os.path.join(land, NEW), "wb").close()
    database = doc["loads"]["tgt_schema"]
    assert deep_clone(spark, doc, TableRef("spark_catalog", database, "copy")) == 1
    with open(os.path.join(land, NEW), "wb") as file:
        file.write(b"made-up damage for the test, not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        deep_clone(spark, doc, TableRef("spark_catalog", database, "other_copy"))


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_footers_behind_hadoop_only_storage_are_read_in_tasks(spark, workdir, monkeypatch, fmt):
    from tableload.sources import footers

    store = f"store{uuid.uuid4().hex[:8]}"
    spark._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{store}.link./landing", f"file:{workdir}")
    for name, rows in (("a", 2), ("b", 3), ("other", 1)):
        spark.range(rows).coalesce(1).write.format(fmt).save(f"{workdir}/{name}")
    os.mkdir(f"{workdir}/skipped")
    with open(f"{workdir}/skipped/part-0", "wb") as file:
        file.write(b"made-up damage for the test")
    monkeypatch.setattr(footers, "_schema_of", lambda *_: pytest.fail("a file was looked at from the driver"))
    chosen = spark.createDataFrame([("a/",), ("b/",)], "name string")
    found = footers.stored_files(spark, fmt, f"viewfs://{store}/landing", chosen, {}).collect()
    assert sorted((r["name"], r["num_rows"]) for r in found) == [("a/", 2), ("b/", 3)]
    assert len({r["layout"] for r in found}) == 1


def test_many_small_files_become_few_target_files(spark, workdir):
    land, doc = make_job(workdir, spark)
    for i in range(300):
        write(land, f"t_2024-01-01T{i:05d}.parquet", [(i, "a", "20240101")])
    assert run_job(spark, doc, initial_mark="t_2023").rows_loaded == 300
    files = spark.table(f"spark_catalog.{doc['loads']['tgt_schema']}.t").inputFiles()
    assert len(files) <= spark.sparkContext.defaultParallelism + 1
    assert [r[0] for r in target_rows(spark, doc)] == [*range(300)]
