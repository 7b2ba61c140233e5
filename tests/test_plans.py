"""Physical plans: pushdown, pruning, no shuffle where none is needed."""

import contextlib
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tableload.config import TransformStep
from tableload.operators.transforms import apply_transforms
from tableload.plans import records
from tableload.sources.scans import read_deliveries


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_accounts_limits_groups_before_the_shuffle(spark, sf001):
    text = plan(records.top_accounts_by_company(spark, sf001))
    assert "WindowGroupLimit" in text
    assert "PushedFilters: [IsNotNull(company_code), IsNotNull(account_code)]" in text
    assert "ReadSchema: struct<company_code:string,account_code:string>" in text


def test_rewrites_are_narrow_and_pruned(spark, sf001):
    text = plan(records.standardize_posting_date(spark, sf001))
    assert "Exchange" not in text
    assert "ReadSchema: struct<source_file:string,doc_no:string,doc_line:int,posting_date:string>" in text


def test_loader_transforms_stay_in_codegen(spark, workdir):
    folder = os.path.join(workdir, "land")
    os.makedirs(folder)
    table = pa.table({"code": ["a b"], "day": ["20240101"]})
    pq.write_table(table, os.path.join(folder, "t_2024-01-01T00:00:00Z.parquet"))
    raw = read_deliveries(spark, "parquet", folder, ["t_2024-01-01T00:00:00Z.parquet"])
    steps = [
        TransformStep("standardize_date", "", ["day"], {"dt_src_format": "yyyyMMdd"}),
        TransformStep("remove_spaces", "", ["code"], {}),
    ]
    text = plan(apply_transforms(raw, steps))
    assert "Exchange" not in text
    assert "EvalPython" not in text
    assert "* Project" in text  # starred operators run in whole-stage codegen
    assert [tuple(r) for r in apply_transforms(raw, steps).select("code", "day").collect()] == [
        ("ab", "2024-01-01")
    ]


def test_hot_delivery_is_counted_before_the_shuffle(spark, workdir):
    """One delivery holds a third of the rows; per-file reports aggregate
    partially on the map side, so the hot file never forms a hot partition."""
    from tableload.plans import records

    rows = [("hot.parquet", f"d{i}", i % 7) for i in range(3000)]
    rows += [(f"f{i % 50}.parquet", f"d{i}", i % 7) for i in range(6000)]
    # Made-up deliveries for the test.
    df = spark.createDataFrame(rows, "source_file string, doc_no string, doc_line int")
    cols = ["company_code", "account_code", "posting_date", "value_date", "entry_date",
            "amount", "currency", "description", "ext_batch_ref", "note", "changed_at"]
    from pyspark.sql import functions as F

    full = df.select("*", *[F.lit(None).cast("string").alias(c) for c in cols])
    full = full.withColumn("amount", F.col("amount").cast("double")).withColumn(
        "changed_at", F.col("changed_at").cast("timestamp")
    )
    root = os.path.join(workdir, "meta")
    full.write.parquet(os.path.join(root, "delivered_records.parquet"))
    for report in (records.null_profile_by_delivery, records.duplicate_rows_in_delivery):
        text = plan(report(spark, root))
        assert "partial_count" in text
        exchange = text.index("Exchange")
        assert text.index("HashAggregate") < exchange or "partial_" in text[exchange:]
    out = {r["column_name"]: r for r in records.null_profile_by_delivery(spark, root).collect()
           if r["source_file"] == "hot.parquet"}
    assert out["doc_no"]["n_rows"] == 3000 and out["note"]["n_null"] == 3000
