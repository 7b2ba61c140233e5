"""Pack tokenized documents into training sequences of fixed size.

Only documents longer than a sequence are cut. How the pieces fit together
depends on their lengths alone, so the plan is made from a count of pieces for
each length, which never has more entries than a sequence has tokens. A piece's
rank among the pieces of its length then says which place in the plan it takes.

The plan fills gaps exactly where it can: with one piece of the gap's length,
else with two or three whose lengths add up to it, as long as the counts last.
The rest goes by best fit.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.llm.storage import read_table, saved, unused_name
from tableload.llm.token_counts import PATTERN, UNSPLIT, byte_letters, pre_tokens

SEQUENCE = 1024
END_OF_DOCUMENT = 2

#: Documents that a worker encodes before it passes their pieces on.
AT_ONCE = 256

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Columns for the task that made a piece and the piece's rank in it.
RANKS = ("task", "rank_in_task")


class Encoder:
    """The byte-level tokenizer in a ``tokenizers`` file, by the faster library
    that gives the same ids. Special strings in texts stay special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, s)): n for s, n in definition["model"]["vocab"].items() if s not in special}
        self.texts, self.words = (
            tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
            for pattern in (PATTERN, UNSPLIT)
        )
        self.special = special
        self.around_special = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})")

    def ids(self, text: str) -> list[int]:
        try:
            return self.texts.encode(text, allowed_special="all")
        except ValueError:  # the library can't split about a million blanks in a row
            parts = self.around_special.split(text)
            words = chain.from_iterable([part] if part in self.special else pre_tokens(part) for part in parts)
            return list(chain.from_iterable(self.words.encode(word, allowed_special="all") for word in words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, made once."""
    return Encoder(path)


class TaskRanks:
    """Ranks each piece that a task makes or reads among the task's pieces of its length."""

    def __init__(self, capacity: int):
        self.task = TaskContext.get().partitionId()
        self.seen = np.zeros(capacity + 1, dtype=np.int64)

    def columns(self, length: np.ndarray) -> list[pa.Array]:
        """The task's number and the rank, for the next pieces."""
        order = np.argsort(length, kind="stable")
        ordered = length[order]
        ranks = np.empty(len(length), dtype=np.int64)
        ranks[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + self.seen[ordered]
        self.seen += np.bincount(length, minlength=len(self.seen))
        return [pa.array(np.full(len(length), self.task, dtype=np.int32)), pa.array(ranks)]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE, ranks: tuple[str, str] | None = None) -> DataFrame:
    """Each document's ids with its end mark, cut into pieces of ``capacity``
    tokens of which only the first may be shorter: ``doc_id, piece, start, length,
    ids`` (little-endian 32-bit numbers). A null text is an empty one.

    With ``ranks``, two more columns of these names hold what :func:`ranked_in_task` adds.
    """
    schema = T.StructType.fromDDL(PIECES)
    for name, kind in zip(ranks or (), (T.IntegerType(), T.LongType())):
        schema = schema.add(name, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, ranked = encoder(tokenizer), TaskRanks(capacity)
        # Few documents at a time, so that a worker never holds the ids of a whole batch.
        for part in (batch.slice(first, AT_ONCE) for batch in batches for first in range(0, batch.num_rows, AT_ONCE)):
            docs, pieces, starts, lengths, contents = [], [], [], [], []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = np.array([*tokens.ids(text or ""), END_OF_DOCUMENT], dtype="<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    docs.append(doc)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    contents.append(ids[start:end].tobytes())
            columns = [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64())]
            columns += [pa.array(lengths, pa.int64()), pa.array(contents, pa.binary())]
            if ranks:
                columns += ranked.columns(np.array(lengths, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


class LengthSums:
    """Which gaps the pieces left can fill exactly. Sets of lengths and of sums of
    two lengths are kept as the bits of a number."""

    def __init__(self, left: list[int]):
        self.left = left
        self.lengths = [length for length, n in enumerate(left) if n]
        self.singles = sum(1 << length for length in self.lengths)
        self.pairs = 0
        for length in self.lengths:
            self.pairs |= self.singles << length

    def available(self, *lengths: int) -> bool:
        return all(self.left[length] >= lengths.count(length) for length in lengths)

    def pair(self, gap: int, *taken: int) -> tuple[int, ...] | None:
        if self.pairs >> gap & 1:
            for first in self.lengths:
                if first * 2 > gap:
                    break
                if self.singles >> (gap - first) & 1 and self.available(gap - first, first, *taken):
                    return gap - first, first
        return None

    def fill(self, gap: int, *taken: int) -> tuple[int, ...] | None:
        """One, two or three lengths that add up to ``gap``, with enough pieces
        left besides those taken."""
        if self.singles >> gap & 1 and self.available(gap, *taken):
            return (gap,)
        if found := self.pair(gap, *taken):
            return found
        for longest in reversed(self.lengths):
            if longest < gap <= longest * 3 and (rest := self.pair(gap - longest, longest, *taken)):
                return longest, *rest
        return None


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences to make: how many, and the lengths in each.

    The longest piece left opens a sequence. Its gap is filled exactly if that
    is possible; otherwise the longest piece that fits goes in, and the smaller
    gap is tried again. As many equal sequences are made at once as the counts
    allow, so the plan stays short however many pieces there are.
    """
    left = [counts.get(length, 0) for length in range(capacity + 1)]
    plan = []
    while any(left):
        sums = LengthSums(left)
        content = [sums.lengths[-1]]
        gap = capacity - content[0]
        while gap:
            fill = sums.fill(gap, *content)
            if fill is None:
                fitting = (n for n in reversed(sums.lengths) if n <= gap and sums.available(n, *content))
                fill = tuple(islice(fitting, 1))
            if not fill:
                break
            content += fill
            gap -= sum(fill)
        times = min(left[length] // content.count(length) for length in content)
        for length in content:
            left[length] -= times
        plan.append((times, tuple(content)))
    return plan


class Places:
    """The plan turned round: which sequence and offset the n-th piece of a
    length gets. Its size depends on the plan, not on the number of pieces."""

    def __init__(self, plan: list[tuple[int, tuple[int, ...]]], capacity: int):
        next_rank = [0] * (capacity + 1)
        rows: list[tuple[int, int, int, int]] = []
        sequence = 0
        for times, content in plan:
            offset = 0
            for length in content:
                rows.append((length, next_rank[length], sequence, offset))
                next_rank[length] += times
                offset += length
            sequence += times
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
        self.length, self.rank, self.sequence, self.offset = table.T
        self.key = self.length * 2**48 + self.rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, length.astype(np.int64) * 2**48 + rank, side="right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def ranked_in_task(pieces: DataFrame, group: str, rank: str, capacity: int) -> DataFrame:
    """Add the number of the task that holds a piece as ``group``, and as ``rank`` how
    many pieces of the same length come before it there."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = TaskRanks(capacity)
        for batch in batches:
            added = ranked.columns(batch.column("length").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, group, rank])

    fields = [*pieces.schema.fields, T.StructField(group, T.IntegerType()), T.StructField(rank, T.LongType())]
    return pieces.mapInArrow(number, T.StructType(fields))


def pack(pieces: DataFrame, capacity: int = SEQUENCE, ranks: tuple[str, str] | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to
    ``capacity``; all other columns stay.

    Pieces are stored once, each with the number of the task that wrote it and its
    rank among that task's pieces of its length. The counts of earlier tasks are added
    to the rank, so the pieces themselves are never shuffled. ``ranks`` names the columns
    that hold both already; they are left out of the result.
    """
    group, row = ranks or (unused_name(pieces, name) for name in ("group", "row"))
    before, key = unused_name(pieces, "before"), unused_name(pieces, "key")
    stored = saved(pieces if ranks else ranked_in_task(pieces, group, row, capacity))
    sizes = stored.groupBy("length", group).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sizes = saved(sizes.withColumn(before, F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    counts = {int(length): int(n) for length, n in sizes.groupBy("length").agg(F.sum("n")).collect()}
    places = Places(plan_sequences(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # One row for each task and length. Rows wait for Python with all their columns, so
    # a piece is joined to its own count only.
    slot = F.col(group).cast("long") * (capacity + 1) + F.col("length")
    starts = sizes.select(slot.alias(key), before)
    ranked = stored.withColumn(key, slot).join(F.broadcast(starts), key)
    placed = ranked.withColumn(row, place("length", F.col(row) + F.col(before)))
    kept = [c for c in pieces.columns if c not in (group, row)]
    return placed.select(*kept, F.col(row)["sequence_id"].alias("sequence_id"), F.col(row)["offset"].alias("offset"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Training sequences with their tokens, as placed pieces."""
    return pack(token_pieces(documents, tokenizer or default_tokenizer(), capacity, RANKS), capacity, RANKS)


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids.
    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    pieces = token_pieces(read_table(spark, root, "documents"), tokenizer or default_tokenizer(), ranks=RANKS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *RANKS)
    return pack(digests, ranks=RANKS)
