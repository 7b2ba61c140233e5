"""Repaired logs and loads taken back, on made-up deliveries and log rows."""

import datetime as dt

import pytest
from test_job import log_rows, make_job, target_rows, write
from test_recovery import FIRST, SCHEMA, SECOND, target_of

import tableload.plans.upkeep as upkeep
from tableload.config import JobConfig
from tableload.errors import LoadError
from tableload.plans.job import run_job
from tableload.plans.sinks import TableRef

LOG = "table_name string, file_name string, row_count long, loaded_at timestamp, run_id long"
EARLY, LATE = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)


def test_repaired_log_has_one_clean_row_per_load(spark, workdir, monkeypatch):
    _, doc = make_job(workdir, spark)
    cfg = JobConfig.from_dict(doc)
    rows = [
        (" gl ", "/land/gl/a", None, EARLY, 1), ("GL", "a", 5, EARLY, None), ("GL", "a", 4, EARLY, 3),
        ("GL", "a", None, LATE, 4), ("gl", "x/b/", None, EARLY, 1), ("GL", "b c ", None, EARLY, None),
        ("GL", None, 7, EARLY, 1), ("gl ", "", 7, EARLY, 1), ("gl ", "x/ \t ", 7, EARLY, 1), ("gl ", "x/ \t ", 7, EARLY, 1),
    ]
    spark.createDataFrame(rows, LOG).write.saveAsTable(cfg.log_name)
    known = spark.createDataFrame([("a", 9), ("b", 0)], "source_file string, n_rows long")
    unnamed = TableRef("spark_catalog", cfg.log_schema, "unnamed")
    replace = upkeep.replace_rows

    def stop_before_the_log(df, target):
        if target.name == cfg.log_name:
            raise InterruptedError("stopped")
        replace(df, target)

    monkeypatch.setattr(upkeep, "replace_rows", stop_before_the_log)
    with pytest.raises(InterruptedError):
        upkeep.repair_log(spark, cfg, known, unnamed)
    assert spark.table(cfg.log_name).count() == len(rows)
    monkeypatch.undo()
    for _ in range(2):
        upkeep.repair_log(spark, cfg, known, unnamed)
        assert sorted(map(tuple, spark.table(cfg.log_name).collect())) == [
            ("GL", "a", 5, EARLY, 3), ("GL", "a", 9, LATE, 4), ("GL", "b c ", None, EARLY, None), ("GL", "b/", 0, EARLY, 1),
        ]
        kept = [tuple(r)[:5] for r in spark.table(unnamed.name).collect()]
        assert sorted(kept, key=str) == sorted(rows[6:], key=str)


def test_undone_load_can_be_loaded_again(spark, workdir):
    land, doc = make_job(workdir, spark)
    spark.sql(f"CREATE TABLE {target_of(doc)} ({SCHEMA}, source_file string) USING orc")
    write(land, f"{FIRST}.parquet", [(1, "a", "20240501"), (2, "b", "20240502")])
    run_job(spark, doc, keep_source_file=True, run_id=1)
    write(land, f"{SECOND}/", [(1, "a", "20240501"), (1, "a", "20240501")])
    run_job(spark, doc, keep_source_file=True, run_id=2)
    before = target_rows(spark, doc), log_rows(spark, doc)
    for _ in range(2):
        undone = upkeep.undo_loads(spark, [(doc, 2)])
        assert target_rows(spark, doc) == [(1, "a", "2024-05-01"), (2, "b", "2024-05-02")]
        assert [r[1] for r in log_rows(spark, doc)] == [f"{FIRST}.parquet"]
        assert undone.count() in (0, 1)
    run_job(spark, doc, keep_source_file=True, run_id=3)
    assert (target_rows(spark, doc), log_rows(spark, doc)) == before


@pytest.mark.parametrize(("column", "partitions"), [("", ""), (", source_file string", "PARTITIONED BY (day)")])
def test_load_that_cannot_be_undone_stays(spark, workdir, column, partitions):
    land, doc = make_job(workdir, spark)
    spark.sql(f"CREATE TABLE {target_of(doc)} ({SCHEMA}{column}) USING parquet {partitions}")
    write(land, f"{FIRST}.parquet", [(1, "a", "20240501")])
    run_job(spark, doc, keep_source_file=bool(column), run_id=1)
    with pytest.raises(LoadError):
        upkeep.undo_loads(spark, [(doc, 1)])
    assert len(target_rows(spark, doc)) == len(log_rows(spark, doc)) == 1


def test_latest_load_is_the_last_started_run_with_log_rows(spark):
    runs = [(1, 10, EARLY), (1, 11, LATE), (1, 12, LATE), (1, 13, LATE), (2, 20, EARLY), (3, 30, EARLY)]
    log = [(10,), (11,), (12,), (12,), (20,), (None,)]
    found = upkeep.latest_loads(
        spark.createDataFrame(runs, "config_id long, run_id long, started_at timestamp"), spark.createDataFrame(log, "run_id long")
    )
    assert sorted(map(tuple, found.collect())) == [(1, 12), (2, 20)]
