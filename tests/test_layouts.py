import pytest
from pyspark.sql import types as T

from tableload.operators.layouts import compare_layouts, compare_schemas
from tableload.plans import logs


def struct(ddl):
    fields = []
    for part in ddl.split(", "):
        name, typ = part.split(" ")
        fields.append(T.StructField(name, {"bigint": T.LongType(), "int": T.IntegerType(),
                                           "string": T.StringType(), "double": T.DoubleType()}[typ]))
    return T.StructType(fields)


TARGET = struct("id bigint, name string, amount double")


@pytest.mark.parametrize(
    "ddl,expected",
    [
        ("id bigint, name string, amount double", set()),
        ("id bigint, name string, amount double, note string", {("note", "added")}),
        ("id bigint, name string", {("amount", "dropped")}),
        ("id int, name string, amount double", {("id", "type_changed")}),
        ("id bigint, title string, amount double", {("title", "added"), ("name", "dropped")}),
        ("name string, id bigint, amount double", {("name", "moved"), ("id", "moved")}),
    ],
)
def test_schema_drift_cases(ddl, expected):
    found = compare_schemas(struct(ddl), TARGET)
    assert {(c, k) for c, k, _, _ in found} == expected


def test_compare_layouts_frame(spark):
    inc = spark.createDataFrame(
        [("f1", 1, "name", "string"), ("f1", 2, "id", "bigint"), ("f2", 1, "id", "int")],
        "f string, position int, column_name string, data_type string",
    )
    ref = spark.createDataFrame(
        [(f, p, c, d) for f in ("f1", "f2") for p, c, d in ((1, "id", "bigint"), (2, "name", "string"))],
        "f string, position int, column_name string, data_type string",
    )
    got = {(r["f"], r["column_name"], r["change"]) for r in compare_layouts(inc, ref, ["f"]).collect()}
    assert got == {("f1", "name", "moved"), ("f1", "id", "moved"), ("f2", "id", "type_changed"),
                   ("f2", "name", "dropped")}


def test_audit_compares_files_stored_alike_once(spark, workdir, monkeypatch):
    names = [f"t_{i:02d}.parquet" for i in range(30)]
    tables = {
        "job_runs": ([(1, 7, "SUCCEEDED")], "run_id long, config_id long, status string"),
        "ingestion_log": ([("T", n, 2, 1) for n in names], "table_name string, file_name string, row_count long, run_id long"),
        "file_columns": ([(n, *c) for n in names for c in ((1, "id", "int"), (2, "note", "string"))], "source_file string, position int, column_name string, data_type string"),
        "target_columns": ([(7, 1, "id", "bigint")], "config_id long, position int, column_name string, data_type string"),
        "delivered_records": ([(n,) for n in names * 2], "source_file string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{name}.parquet")
    compared = []

    def compare(incoming, reference, keys):
        compared.append(incoming.count())
        return compare_layouts(incoming, reference, keys)

    monkeypatch.setattr(logs, "compare_layouts", compare)
    assert [tuple(r) for r in logs.load_audit_by_run(spark, workdir).collect()] == [(1, 7, "SUCCEEDED", 30, 60, 60, 60)]
    assert compared == [2]
