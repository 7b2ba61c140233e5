"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct five-word shingles. One permutation
scatters the shingles over a ring, and a second one, shifted by one place more for
every coordinate, gives all coordinates of the signature. Documents that agree in
a band of coordinates are candidates; the full sets decide.

A group of candidates isn't compared pair by pair. Its first member, the one that
meets most others in all its bands, is held against the rest, and what that links
is one component. Only members of
different components are compared further, with more first members each time,
until every such pair has been decided. A sketch of each set, the parities of how
many of its shingles fall into each of 512 cells, says in how many shingles two sets
differ at least. That rules out most of these pairs without their texts, and never
one that is similar enough; the longer the texts, the fewer it can rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.llm.components import components
from tableload.llm.storage import read_table, saved

WORDS = 5
#: Documents are linked if their sets overlap by at least this many hundredths.
SIMILARITY = 85
#: At that similarity, all bands differ for one pair in 80,000.
BANDS, BAND_ROWS = 24, 6
#: By how much the number of first members grows from pass to pass.
GROWTH = 64
#: Words of 64 bits in a parity sketch; 512 cells in all.
PARITY_WORDS = 8

MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 256


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a whole text, as 64-bit hashes. Words are
    split at ASCII white space, with A to Z in lower case. A text of fewer than
    five words is one shingle; one without words has none."""
    words = (text or "").encode("utf-8").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        out = out * MIX + hashes[at : len(hashes) - size + 1 + at]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(members: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set, ``BANDS * BAND_ROWS`` long."""
    ring = ((members * MIX) >> np.uint64(32)).astype(np.uint32)  # the first permutation
    step = np.uint32(0x85EBCA6B)
    shifts = np.arange(BANDS * BAND_ROWS, dtype=np.uint32) * step
    least = np.full(len(shifts), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(ring), CHUNK):
        # The second permutation, a multiply-and-fold mix, of each place plus the
        # shift; the shift is multiplied beforehand.
        places = (ring[start : start + CHUNK] * step)[:, None] + shifts
        places ^= places >> np.uint32(15)
        places *= np.uint32(0xC2B2AE35)
        places ^= places >> np.uint32(16)
        places *= np.uint32(0x27D4EB2F)
        np.minimum(least, places.min(axis=0), out=least)
    return least


def band_keys(members: np.ndarray) -> np.ndarray:
    """One key for each band, which equal bands share."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature(members).reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ column) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def parities(members: np.ndarray) -> np.ndarray:
    """For each cell, one bit that tells whether an odd number of members fall into
    it. Where the bits of two sets differ, so does at least one member."""
    cells = 64 * PARITY_WORDS
    counts = np.bincount((members * MIX >> np.uint64(32)).astype(np.int64) % cells, minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def sketches(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, parity`` of every document."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                members = shingles(text)
                bands = band_keys(members) if len(members) else None
                rows.append((doc, len(members), xxhash.xxh3_128_digest(members.tobytes()), bands, parities(members)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "parity"])

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, parity array<long>"
    return documents.select("doc_id", "text").mapInPandas(sketch, schema)


def similar(pairs: DataFrame, documents: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets overlap enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, one = None, shingles(None)
        for batch in batches:
            linked = []
            for first, second in zip(batch["text_a"], batch["text_b"], strict=True):
                if first != last:  # the pairs of one document come together
                    last, one = first, shingles(first)
                other = shingles(second)
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= similarity * (len(one) + len(other) - common))
            yield batch.loc[linked, ["a", "b"]]

    texts = documents.select("doc_id", "text")
    spokes = pairs.join(texts.toDF("b", "text_b"), "b")
    return spokes.join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the least ``doc_id`` that can be reached over links, and
    the document with that id is the one to keep. Texts that are null or without
    words are linked with nothing. Rows that share an id are one document; rows
    without an id are kept and belong to no component.
    """
    stored = saved(sketches(documents))
    filled = stored.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = filled.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("parity").alias("parity")
    )
    copies = filled.join(same.select("set_key", F.col("doc_id").alias("b")), "set_key").select(F.col("doc_id").alias("a"), "b")
    found = components(copies)

    groups = same.select("doc_id", "n", "parity", F.explode("bands").alias("key"))
    shared = groups.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    groups = saved(groups.join(shared, "key"))
    groups = saved(groups.join(groups.groupBy("doc_id").agg(F.sum("members").alias("met")), "doc_id"))
    component = groups.select("doc_id", F.col("doc_id").alias("component")).distinct()
    decided, hubs = 0, 1
    while True:
        # Groups that lie in one component, or whose members have all been first, are done.
        groups = groups.drop("component").join(component, "doc_id")
        open_keys = groups.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
        groups = saved(groups.join(open_keys.where((F.col("low") != F.col("high")) & (F.col("size") > decided + 1)).select("key"), "key"))
        if groups.isEmpty():
            break
        first = first_members(groups, decided, hubs)
        rest = groups.select("key", F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("parity").alias("parity_b"), F.col("component").alias("component_b"))
        pairs = first.join(rest, "key").where(
            (F.col("component_a") != F.col("component_b"))
            & may_be_similar(F.col("n_a") + F.col("n_b"), differing(F.col("parity_a"), F.col("parity_b")), similarity)
        )
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links = saved(similar(pairs, documents, similarity))
        if not links.isEmpty():
            found = components(found.toDF("a", "b").unionByName(links))
        component = with_component(groups.select("doc_id").distinct(), found)
        decided, hubs = decided + hubs, hubs * GROWTH
    labelled = with_component(stored.select("doc_id", "n_shingles"), found)
    return labelled.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def differing(one: Column, other: Column) -> Column:
    """In how many members two sets with these parities differ at least."""
    bits = [F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(PARITY_WORDS)]
    return sum(bits[1:], bits[0])


def may_be_similar(sizes: Column, difference: Column, similarity: int) -> Column:
    """Whether two sets with so many members in all, and at least ``difference``
    that only one of them has, can be similar enough."""
    return 100 * (sizes - difference) >= similarity * (sizes + difference)


def first_members(groups: DataFrame, skip: int, take: int) -> DataFrame:
    """Members ``skip + 1`` to ``skip + take`` of each group: those that meet
    most others first. Spark keeps only that many of a group in each task before it
    brings them together."""
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("met"), "doc_id"))
    ranked = groups.withColumn("rank", rank).where(F.col("rank") <= skip + take).where(F.col("rank") > skip)
    return ranked.select("key", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("parity").alias("parity_a"), F.col("component").alias("component_a"))


def with_component(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Add each document's component, which is its own id if it has no links."""
    joined = documents.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def without_near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents with one of each group of near duplicates."""
    removed = near_duplicates(documents, similarity).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(removed, "doc_id", "left_anti").select(*documents.columns)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
