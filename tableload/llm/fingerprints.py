"""Document fingerprints by SimHash, and a search for all that are close.

Words and pairs of neighbouring words are hashed to 256 bits each. Every hash votes on
each bit of the document's fingerprint, for or against, and the sign of the sum decides.
Pairs weigh more, since they say more about a text than single words. The share of bits
in which two fingerprints differ is about the angle between the texts' term counts.

To find fingerprints within a Hamming radius, the bits are cut into one block more than
half the radius allows to be hit twice: see ``within_radius``.

Words are runs of characters other than white space, with A to Z in lower case. A text
without words has the fingerprint of no votes, all zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.word_hashes import RangeHashes, byte_set, mixed, stretches, word_bounds

LANES = 4
BITS = 64 * LANES
PAIR_WEIGHT = 3
BLANKS = byte_set(b" \t\n\x0b\x0c\r")
BLANK = re.compile(rb"[ \t\n-\r]")
LANE_SEEDS = mixed(np.arange(1, LANES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
# Terms whose bits are spread out at a time.
TERM_ROWS = 1 << 15


def votes(terms: np.ndarray, owners: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text and bit, how many of its terms have the bit set, less those that have not."""
    total = np.zeros((n_texts, BITS), np.int64)
    for start in range(0, len(terms), TERM_ROWS):
        own = owners[start : start + TERM_ROWS]
        lanes = mixed(terms[start : start + TERM_ROWS, None] ^ LANE_SEEDS)
        # One byte a bit; eight of them are added at once, over at most 255 terms.
        bits = np.unpackbits(lanes.astype(">u8").view(np.uint8), axis=1).view(np.uint64)
        firsts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        lengths = np.diff(np.r_[firsts, len(own)])
        runs = np.flatnonzero((np.arange(len(own)) - np.repeat(firsts, lengths)) % 255 == 0)
        counted = np.add.reduceat(bits, runs, axis=0).view(np.uint8)
        counted = np.add.reduceat(counted, np.searchsorted(runs, firsts), axis=0, dtype=np.int64)
        total[own[firsts]] += 2 * counted - lengths[:, None]
    return total


def fingerprints_of(texts: list[bytes], hashes: RangeHashes) -> np.ndarray:
    """The fingerprints of the texts, four 64-bit numbers each."""
    total = np.zeros((len(texts), BITS), np.int64)
    for data, firsts, numbers, _ in stretches(texts, BLANK):
        starts, ends = word_bounds(data, BLANKS)
        if not len(starts):
            continue
        part = np.searchsorted(firsts, starts, side="right") - 1
        words = hashes.of_words(data, starts, ends)
        low, high = numbers[0], numbers[-1] + 1
        owners = numbers[part] - low
        total[low:high] += votes(words, owners, high - low)
        paired = part[1:] == part[:-1]
        if paired.any():
            pairs = hashes.of_phrases(words, 2)[paired]
            total[low:high] += PAIR_WEIGHT * votes(pairs, owners[1:][paired], high - low)
    return np.packbits(total > 0, axis=1).view(">u8").astype(np.int64)


def fingerprint(text: Column) -> Column:
    """The text's fingerprint as an array of four longs; a null counts as an empty text."""

    @F.pandas_udf("array<long>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = RangeHashes(seed=1)
        for texts in batches:
            yield pd.Series(list(fingerprints_of(texts.tolist(), hashes)), dtype=object)

    return compute(F.coalesce(text, F.lit("")).cast("binary"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[lane]), 16, "0") for lane in range(LANES)]))


def distance(one: Column, other: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(one[lane].bitwiseXOR(other[lane])) for lane in range(1, LANES)), F.bit_count(one[0].bitwiseXOR(other[0])))


def likeness(one: Column, other: Column) -> Column:
    """The cosine of the texts' term counts as their fingerprints tell it: 1 for equal
    texts, about 0 for texts without common terms."""
    return F.greatest(F.lit(0.0), F.cos(distance(one, other) * (np.pi / BITS)))


def within_radius(queries: DataFrame, documents: DataFrame, radius: int) -> DataFrame:
    """All pairs of a query and another document whose fingerprints differ in at most
    ``radius`` bits: ``query_id``, ``doc_id``, ``distance``.

    Both tables hold ``doc_id`` and ``fingerprint``. The fingerprint is cut into
    ``radius + 1`` blocks. Close fingerprints agree in at least one of them, so for each
    block there is a table that has this block moved to the front as its key. A pair is
    taken from the first table that holds it. Equal fingerprints are compared once.
    """
    if not 0 <= radius < BITS // 8:
        raise ValueError(f"the radius must be from 0 to {BITS // 8 - 1}")
    digits = [BITS // 4 * i // (radius + 1) for i in range(radius + 2)]

    def blocks(text: Column) -> list[Column]:
        return [F.substring(text, start + 1, end - start) for start, end in zip(digits, digits[1:])]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.posexplode(F.array(*blocks(as_text(F.col(name))))).alias("block", "key"))

    found = tables(queries, "one").join(tables(documents, "other"), ["block", "key"])
    agreeing = F.array(*[a == b for a, b in zip(blocks(as_text(F.col("one"))), blocks(as_text(F.col("other"))))])
    close = found.where(distance(F.col("one"), F.col("other")) <= radius).where(F.array_position(agreeing, True) == F.col("block") + 1)
    close = close.select("one", "other", distance(F.col("one"), F.col("other")).cast("int").alias("distance"))
    asked = queries.select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("one"))
    others = documents.select("doc_id", F.col("fingerprint").alias("other"))
    pairs = asked.join(close, "one").join(others, "other").where(~F.col("query_id").eqNullSafe(F.col("doc_id")))
    return pairs.select("query_id", "doc_id", "distance")
