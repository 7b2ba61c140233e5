"""Find benchmark passages in documents by greedy string tiling.

A document is compared with a benchmark item if they share a seed, a run of
``SEED`` words. The longest run of words common to both is then marked, then the
longest among the words still unmarked, and so on. The share of the item's words
that end up marked is its coverage, which stays high when the passage was cut
into parts and put back in another order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.storage import read_table, unused_name

SEED = 5
#: Shorter common runs don't count as tiles.
SHORTEST_TILE = 3
COVERAGE = 0.6
#: Characters of benchmark text that are held in memory at a time.
BLOCK_CHARS = 20_000_000

WORD = re.compile(r"[^\W_]+")
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2**64
INVERSE = pow(BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class RunningHash:
    """Karp-Rabin hashes of all runs of a length, from one running sum."""

    def __init__(self, words: np.ndarray):
        values = (words.astype(np.uint64) + np.uint64(2)) * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(words)), dtype=np.uint64)])
        self.undo = powers(INVERSE, len(words))

    def runs(self, length: int) -> np.ndarray:
        if length >= len(self.sums):
            return np.zeros(0, np.uint64)
        return (self.sums[length:] - self.sums[:-length]) * self.undo[: len(self.sums) - length]


def tiles(item: np.ndarray, document: np.ndarray, shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs, longest first: start in the item, start in
    the document, length."""
    item_hash, document_hash = RunningHash(item), RunningHash(document)
    item_free, document_free = np.ones(len(item), bool), np.ones(len(document), bool)
    found = []
    for length in range(min(len(item), len(document)), shortest - 1, -1):
        places = defaultdict(list)
        runs = item_hash.runs(length)
        for start in range(len(runs)):
            if item_free[start : start + length].all():
                places[int(runs[start])].append(start)
        if not places:
            continue
        there = document_hash.runs(length)
        for at in np.flatnonzero(np.isin(there, np.fromiter(places, np.uint64, len(places)))):
            if not document_free[at : at + length].all():
                continue
            for start in places[int(there[at])]:
                if item_free[start : start + length].all() and (item[start : start + length] == document[at : at + length]).all():
                    item_free[start : start + length] = document_free[at : at + length] = False
                    found.append((start, int(at), length))
                    break
    return found


class Benchmark:
    """Benchmark items as numbers, and an index of their seeds."""

    def __init__(self, ids: list, texts: list[str]):
        self.numbers: dict[str, int] = {}
        self.ids, self.items = ids, []
        hashes, owners = [], []
        for text in texts:
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in WORD.findall(text.lower())]
            seeds = RunningHash(np.array(words, np.int64)).runs(SEED)
            hashes.append(seeds)
            owners.append(np.full(len(seeds), len(self.items)))
            self.items.append(np.array(words, np.int64))
        hashes, owners = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, int), *owners])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]

    def matches(self, text: str) -> Iterator[tuple[object, float]]:
        """The items that share a seed with a text, and their coverage."""
        if not len(self.hashes):
            return
        document = np.fromiter(map(self.numbers.get, WORD.findall(text.lower()), iter(lambda: -1, None)), np.int64)
        known = np.concatenate([[0], np.cumsum(document >= 0)])
        if len(document) < SEED or not (known[SEED:] - known[:-SEED] == SEED).any():
            return
        seeds = np.unique(RunningHash(document).runs(SEED)[known[SEED:] - known[:-SEED] == SEED])
        first, last = np.searchsorted(self.hashes, seeds, "left"), np.searchsorted(self.hashes, seeds, "right")
        owners = {int(o) for a, b in zip(first[first < last], last[first < last], strict=True) for o in self.owners[a:b]}
        for owner in sorted(owners):
            item = self.items[owner]
            yield self.ids[owner], sum(length for _, _, length in tiles(item, document)) / len(item)


def contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", coverage: float = COVERAGE) -> DataFrame:
    """Pairs ``key, item_id, coverage`` where a document's whole text covers at
    least ``coverage`` of a benchmark item.

    Words are compared without case and punctuation. Items with fewer than
    ``SEED`` words, and null or empty texts, match nothing. The benchmark is read
    in blocks of bounded size, and each block is held against all documents.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) or 1
    schema = documents.select(F.col(key), F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("coverage")).schema
    out = None
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toPandas()
        shared = documents.sparkSession.sparkContext.broadcast((block["item_id"].tolist(), block["text"].tolist()))

        def find(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = Benchmark(*shared.value)
            for batch in batches:
                rows = [
                    (doc, item, share)
                    for doc, text in zip(batch[key], batch["text"], strict=True)
                    for item, share in index.matches(text or "")
                    if share >= coverage
                ]
                yield pd.DataFrame(rows, columns=[key, "item_id", "coverage"])

        found = documents.select(key, "text").mapInPandas(find, schema)
        out = found if out is None else out.union(found)
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    name = unused_name(documents, "found")
    found = contaminated(documents, benchmark).select(F.col("doc_id").alias(name)).distinct()
    return documents.join(found, documents["doc_id"] == found[name], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item found."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
