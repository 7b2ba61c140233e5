"""Layout comparison: which columns a file adds, drops, retypes or moves.

A layout is a set of ``(keys..., position, column_name, data_type)`` rows.
Two layouts are compared by a full outer join on the keys and the column
name (case-sensitive).  A column only on the incoming side is ``added``;
only on the reference side, ``dropped``; on both with different type text,
``type_changed``; with the same type but a different rank among the columns
both sides share, ``moved``.  A rename is one added and one dropped column.

Ranks are computed per compared pair (one file's handful of columns), so
the window groups stay as small as a file's layout.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGES = ("added", "dropped", "type_changed", "moved")


def compare_layouts(incoming: DataFrame, reference: DataFrame, keys: list[str]) -> DataFrame:
    """One row per difference: ``keys..., column_name, change, source_type, target_type``.

    ``incoming`` and ``reference`` both carry ``keys``, ``position``,
    ``column_name`` and ``data_type``.  Reference rows must already be
    replicated per incoming key (for example per file).
    """
    a = incoming.select(
        *keys,
        "column_name",
        F.col("position").alias("src_pos"),
        F.col("data_type").alias("source_type"),
    )
    b = reference.select(
        *keys,
        "column_name",
        F.col("position").alias("tgt_pos"),
        F.col("data_type").alias("target_type"),
    )
    j = a.join(b, [*keys, "column_name"], "full_outer")
    j = j.withColumn("_shared", F.col("src_pos").isNotNull() & F.col("tgt_pos").isNotNull())
    group = Window.partitionBy(*keys, "_shared")
    ranked = j.withColumn(
        "src_rank", F.when(F.col("_shared"), F.row_number().over(group.orderBy("src_pos")))
    ).withColumn(
        "tgt_rank", F.when(F.col("_shared"), F.row_number().over(group.orderBy("tgt_pos")))
    )
    change = (
        F.when(F.col("tgt_pos").isNull(), F.lit("added"))
        .when(F.col("src_pos").isNull(), F.lit("dropped"))
        .when(F.col("source_type") != F.col("target_type"), F.lit("type_changed"))
        .when(F.col("src_rank") != F.col("tgt_rank"), F.lit("moved"))
    )
    return (
        ranked.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*keys, "column_name", "change", "source_type", "target_type")
    )


def compare_schemas(incoming, reference, unordered: Iterable[str] = ()) -> list[tuple[str, str, str | None, str | None]]:
    """Driver-side comparison of two small schemas (a file's and a table's).

    Same rules as :func:`compare_layouts`; returns ``(column, change,
    source_type, target_type)`` tuples.  Used inside a job, where both
    layouts are already on the driver as analysed schemas.  The place of
    ``unordered`` columns, such as partition columns, doesn't count.
    """
    loose = set(unordered)
    src = [(f.name, f.dataType.simpleString()) for f in incoming.fields]
    tgt = [(f.name, f.dataType.simpleString()) for f in reference.fields]
    ordered = compare_layout_lists([c for c in src if c[0] not in loose], [c for c in tgt if c[0] not in loose])
    return ordered + [f for f in compare_layout_lists(src, tgt) if f[0] in loose and f[1] != "moved"]


def compare_layout_lists(src: list, tgt: list) -> list[tuple[str, str, str | None, str | None]]:
    """Compare two ``[(name, type), ...]`` layouts by the drift rules."""
    src_types = dict(src)
    tgt_types = dict(tgt)
    shared_src = [n for n, _ in src if n in tgt_types]
    shared_tgt = [n for n, _ in tgt if n in src_types]
    out = []
    for n, t in src:
        if n not in tgt_types:
            out.append((n, "added", t, None))
    for n, t in tgt:
        if n not in src_types:
            out.append((n, "dropped", None, t))
    for n in shared_src:
        if src_types[n] != tgt_types[n]:
            out.append((n, "type_changed", src_types[n], tgt_types[n]))
        elif shared_src.index(n) != shared_tgt.index(n):
            out.append((n, "moved", src_types[n], tgt_types[n]))
    return out
