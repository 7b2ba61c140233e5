"""Remove lines that repeat across documents, also with up to two characters changed.

Lines of ``SHORTEST`` characters or more repeat another line if at most ``MAX_EDITS``
insertions, deletions and replacements lie between them, whatever their length; shorter
lines only if they are equal. Blank lines stay.

Two lines within ``k`` edits share at least one of the ``k + 1`` segments that either is
cut into. Each line is therefore indexed under its own segments, and looked up under
every substring that could be a segment of a line of its own length or slightly shorter.
That finds every close pair, at every length. Lines that meet are first told apart by how
often they hold each class of characters, and then compared character by character.

Only the first of a class of equal or nearly equal lines stays. A document of which one
other document holds nearly all, and not much more, is a copy rather than a document with
repeated lines. It stays as it is, for near-duplicate detection to judge.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.components import components
from tableload.llm.storage import read_table, saved, unused_name
from tableload.operators.joins import join_lookup

MAX_EDITS = 2
SHORTEST = 20
#: The share of a document that one other document must hold, and the other way round,
#: for it to count as a copy.
COPIED = 0.9
#: Characters fall into this many classes.
CLASSES = 8


def segment_bounds(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of the ``edits + 1`` segments of a line, of nearly equal size."""
    parts = edits + 1
    cuts = [length * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:], strict=False))


def probe_bounds(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """Where a line of ``length`` can hold a segment of a line no longer than
    itself: the other line's length, the segment's number, start and end here.

    If segment ``i`` is the first that two lines share, each of the ``i`` before it
    took an edit. That bounds the shift on its left by ``i`` and on its right by
    the edits that are left.
    """
    out = []
    for shorter in range(min(edits, length) + 1):
        for i, (start, end) in enumerate(segment_bounds(length - shorter, edits)):
            low = max(-i, shorter - (edits - i))
            high = min(i, shorter + (edits - i))
            out += [
                (length - shorter, i, start + shift, end + shift)
                for shift in range(low, high + 1)
                if start + shift >= 0 and end + shift <= length
            ]
    return out


def within_edits(one: str, other: str, edits: int) -> bool:
    """Whether two texts are at most ``edits`` insertions, deletions and replacements apart.

    Equal ends are left out. Of the table of distances between all beginnings only the
    cells up to ``edits`` off the diagonal are followed, each column as two small numbers
    whose bits say where it rises and where it falls by one.
    """
    start = len(os.path.commonprefix((one, other)))
    one, other = one[start:][::-1], other[start:][::-1]
    start = len(os.path.commonprefix((one, other)))
    one, other = one[start:], other[start:]
    rows, columns = len(one), len(other)
    if abs(rows - columns) > edits or not one or not other:
        return max(rows, columns) <= edits
    width = 2 * edits + 1
    every = (1 << width) - 1
    # Bit b of column j stands for row j - edits + b; the distance is followed along the
    # lowest of these rows, and then along the last one.
    rises, falls, distance = every >> edits << edits, 0, min(edits, rows)
    for column, character in enumerate(other, 1):
        first = column - edits
        same = 0
        for bit in range(max(0, 1 - first), min(width, rows - first + 1)):
            same |= (one[first + bit - 1] == character) << bit
        level = (((same & rises) + rises) ^ rises | same | falls) & every
        up, down = (falls | ~(level | rises)) & every, level & rises
        if column + edits <= rows:
            distance += not level >> (width - 1)
        else:
            last = rows - first
            distance += (up >> last & 1) - (down >> last & 1)
        rises, falls = (down | ~(level >> 1 | up)) & every, level >> 1 & up
    return distance <= edits


def profile(line: str) -> int:
    """How often each class of characters occurs, one byte per class, modulo 256."""
    codes = np.frombuffer(line.encode("utf-32-le", "replace"), dtype="<u4")
    counts = np.bincount((codes * np.uint32(2654435761)) >> np.uint32(29), minlength=CLASSES)
    return int(counts.astype(np.uint8).view("<i8")[0])


def close_profiles(one: Column, other: Column, edits: int) -> Column:
    """Whether the counts allow so few edits: one edit adds at most one character to one
    class and takes at most one from another."""
    more, fewer = F.lit(0), F.lit(0)
    for i in range(CLASSES):
        difference = F.shiftright(one, 8 * i).bitwiseAND(255) - F.shiftright(other, 8 * i).bitwiseAND(255)
        signed = (difference + 384) % 256 - 128
        more, fewer = more + F.greatest(signed, F.lit(0)), fewer + F.greatest(-signed, F.lit(0))
    return F.greatest(more, fewer) <= edits


def text_lines(documents: DataFrame) -> DataFrame:
    """Every line that isn't blank: ``doc_id, line, text, line_key``."""
    lines = documents.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    return lines.where(F.trim("text") != "").withColumn("line_key", F.xxhash64("text"))


def line_key(line: str) -> int:
    """The key that Spark's ``xxhash64`` gives to a line."""
    found = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), seed=42)
    return found - 2**64 if found >= 2**63 else found


def keyed(documents: DataFrame, bounds_of: Callable[[int], list[tuple[int, int, int, int]]], name: str) -> DataFrame:
    """The lines that can have close ones, under the keys of the substrings that
    ``bounds_of`` their length names: ``key``, the line's own key as ``name``, and its
    ``profile``."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bounds: dict[int, list] = {}
        for batch in batches:
            found, lines, profiles = [], [], []
            for line in {line for text in batch["text"] for line in text.split("\n") if len(line) >= SHORTEST}:
                places = bounds.get(len(line)) or bounds.setdefault(len(line), bounds_of(len(line)))
                own, counts = line_key(line), profile(line)
                for length, number, start, end in places:
                    part = f"{length} {number} {line[start:end]}".encode("utf-8", "replace")
                    found.append(xxhash.xxh3_64_intdigest(part) >> 1)
                    lines.append(own)
                    profiles.append(counts)
            yield pd.DataFrame({"key": found, name: lines, f"profile_{name}": profiles}, dtype="int64")

    rows = documents.select("text").where(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    return rows.mapInPandas(keys, f"key long, {name} long, profile_{name} long").repartition("key").dropDuplicates(["key", name])


def near_lines(documents: DataFrame) -> DataFrame:
    """All pairs (``a, b``) of keys of different lines that are close."""
    segments = keyed(documents, lambda n: [(n, i, *ends) for i, ends in enumerate(segment_bounds(n, MAX_EDITS))], "a")
    probes = keyed(documents, lambda n: [p for p in probe_bounds(n, MAX_EDITS) if p[0] >= SHORTEST], "b")
    possible = (F.col("a") != F.col("b")) & close_profiles(F.col("profile_a"), F.col("profile_b"), MAX_EDITS)
    met = segments.join(probes, "key").where(possible)
    pairs = saved(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct())
    texts = join_lookup(text_lines(documents).select("line_key", "text"), wanted, "line_key")
    texts = saved(texts.dropDuplicates(["line_key"]))

    @F.pandas_udf("boolean")
    def close(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([within_edits(a, b, MAX_EDITS) for a, b in zip(one, other, strict=True)], dtype=bool)

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.where(close("text_a", "text_b")).select("a", "b")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """For each document with repeated lines: their numbers (``removed``), the
    documents that keep the lines' first occurrence (``first_ids``), ``links``, the
    pairs of one of its lines and a different text close to it, and whether the document
    is a ``copy`` of another."""
    lines = saved(text_lines(documents).select("doc_id", "line", "line_key", F.length("text").alias("chars")))
    pairs = saved(near_lines(documents))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = both.groupBy(F.col("a").alias("line_key")).agg(F.count("*").alias("links"))

    often = lines.groupBy("line_key").agg(F.count("*").alias("n")).join(links, "line_key", "left").where("n > 1 OR links > 0")
    named = often.join(components(pairs).withColumnRenamed("node", "line_key"), "line_key", "left")
    named = saved(named.select("line_key", F.coalesce("component", "line_key").alias("class"), F.coalesce("links", F.lit(0)).alias("links")))
    occurring = saved(join_lookup(lines, named, "line_key"))
    first = occurring.groupBy("class").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    judged = join_lookup(occurring, first, "class").withColumn("again", F.struct("doc_id", "line") != F.col("first"))

    by_source = judged.groupBy("doc_id", F.when(F.col("again"), F.col("first.doc_id")).alias("source")).agg(
        F.collect_list(F.when(F.col("again"), F.col("line"))).alias("removed"), F.sum("chars").alias("chars"), F.sum("links").alias("links")
    )
    found = by_source.groupBy("doc_id").agg(
        F.flatten(F.collect_list("removed")).alias("removed"),
        F.collect_list("source").alias("first_ids"),
        F.sum("links").alias("links"),
        F.max(F.when(F.col("source") != F.col("doc_id"), F.struct("chars", "source"))).alias("most"),
    )
    sizes = saved(lines.groupBy("doc_id").agg(F.sum("chars").alias("size")))
    found = found.join(sizes, "doc_id").join(sizes.toDF("source", "source_size"), F.col("most.source") == F.col("source"), "left")
    shared = F.col("most.chars") >= COPIED * F.greatest("size", "source_size")
    return found.select("doc_id", "removed", "first_ids", "links", F.coalesce(shared, F.lit(False)).alias("copy"))


def with_repeated_lines(documents: DataFrame, column: str) -> DataFrame:
    """Add a struct of what :func:`repeated_lines` found, and each document's text
    without these lines (``kept_text``). Null texts stay null, and copies of another
    document keep their text. Rows that share an id are treated as one document; rows
    without one stay as they are."""
    found = saved(repeated_lines(documents.select("doc_id", "text")))
    found = found.select(F.col("doc_id").alias(column + "_id"), F.struct("removed", "first_ids", "links", "copy").alias(column))
    joined = documents.join(found, documents["doc_id"] == found[column + "_id"], "left").drop(column + "_id")
    state = F.col(column)
    others = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(state["removed"], i))
    kept = F.when((F.size(state["removed"]) > 0) & ~state["copy"], F.array_join(others, "\n")).otherwise(F.col("text"))
    return joined.withColumn(column, F.struct(state.alias("found"), kept.alias("kept_text")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The same documents, with their repeated lines taken out of ``text`` and
    ``n_chars``, if there is such a column, counted anew."""
    name = unused_name(documents, "repeated")
    cleaned = with_repeated_lines(documents, name).withColumn("text", F.col(name)["kept_text"])
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(*documents.columns)


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with what repeats in it: how many lines repeat, where they
    occur first, how many different texts are close to its lines, and the text
    that is left."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = F.col("repeated.found")
    return with_repeated_lines(documents, "repeated").select(
        "doc_id", F.coalesce(F.size(found["removed"]), F.lit(0)).alias("n_repeated"),
        F.coalesce(found["links"], F.lit(0)).alias("n_links"), found["first_ids"].alias("first_ids"),
        F.col("repeated.kept_text").alias("text"),
    )
