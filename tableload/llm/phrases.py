"""Phrases whose words occur together far more often than by chance.

Phrases are two to five words in a row within a piece of text, pieces ending at
punctuation and line breaks. For each language, a phrase that occurs often is scored by
how much more often it occurs than its parts would meet by chance, at its weakest cut.

1. **Pairs.** Each task hashes all words and pairs of neighbouring words with prefix
   polynomials and counts equal hashes; a shuffle adds the counts up. Frequent ones set
   bits in a filter of fixed size.
2. **Longer phrases.** A longer phrase can only be frequent if all its pairs are. The
   hashes of those that pass the filter are counted alike and make a second filter.
3. **Pointers.** Each task sends the counts of phrases that pass the filters, with a
   pointer to one occurrence. They are added up by two independent hashes, 128 bits in all.
4. **Words.** Only frequent phrases are read back from the texts, each at its first and
   its last pointer, which must hold the same words.
5. **Scores.** The rest joins the phrases to their parts, with exact decimals.

The filters only save work: where they fill up, more phrases are sent, and none is lost.
A language without a name is ``und``, a missing text empty. Repeated rows count each
time. Words are compared with A to Z in lower case.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.llm.storage import read_table, saved
from tableload.llm.word_hashes import RangeHashes, byte_set, mixed, stretches, word_bounds

LONGEST = 5
LEAST_COUNT = 100
PER_LANGUAGE = 2000
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
SEPARATOR = re.compile(rb"[.,;:!?\n-\r]")
IS_SEPARATOR = byte_set(SEPARATORS)
IS_BLANK = byte_set(SEPARATORS + b" \t")
# The filter has 2**26 bits, 8 MB, in rows of 2**15.
FILTER_BITS = 26
ROW_BITS = 15
# Tasks count hashes in lots of about this many, which bounds their memory.
HELD = 1 << 19
HASH_COUNTS = "hash long, n long"
POINTER = "origin long, start int, length int"
PHRASE_COUNTS = f"hash long, check long, words int, n long, {POINTER}"


class HashFilter:
    """A fixed number of bits, set where the hash of something frequent falls."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.bits = np.zeros(2 ** (FILTER_BITS - 3), np.uint8)
        width = 2 ** (ROW_BITS - 3)
        for row, bits in rows:
            self.bits[row * width : (row + 1) * width] = np.frombuffer(bits, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (self.bits[places >> 3] >> (places & 7)) & 1 == 1


def _language_values(languages: pd.Series) -> np.ndarray:
    """A 64-bit number for each language name."""
    codes, names = pd.factorize(languages)
    return pd.util.hash_array(names.to_numpy(dtype=object), categorize=False)[codes]


def _words_of(texts: pd.Series, hashes: RangeHashes):
    """Yield for each stretch the words' starts, ends, hashes, pieces and parts of text."""
    for data, firsts, numbers, offsets in stretches(texts.tolist(), SEPARATOR):
        starts, ends = word_bounds(data, IS_BLANK)
        if len(starts):
            pieces = np.cumsum(IS_SEPARATOR[data], dtype=np.int32)[starts]
            part = np.searchsorted(firsts, starts, side="right") - 1
            yield data, starts, ends, hashes.of_words(data, starts, ends), pieces, numbers[part], offsets[part] - firsts[part]


class Tally:
    """Adds up the counts of equal hashes in a task.

    What repeats stays until the task's end, as far as there is room; the rest is sent on
    after each lot.
    """

    def __init__(self):
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, hashes: np.ndarray) -> Iterator[pd.DataFrame]:
        self.waiting.append(hashes)
        self.size += len(hashes)
        if self.size >= HELD:
            yield self.settled()

    def settled(self, last: bool = False) -> pd.DataFrame:
        """Rows to send: ``hash``, ``n``."""
        fresh, n = np.unique(np.concatenate([self.hashes[:0], *self.waiting]), return_counts=True)
        self.waiting, self.size = [], 0
        hashes, counts = np.concatenate([self.hashes, fresh]), np.concatenate([self.counts, n])
        order = np.argsort(hashes, kind="stable")  # two sorted runs
        firsts = _firsts(hashes[order])
        hashes, counts = hashes[order[firsts]], np.add.reduceat(counts[order], firsts) if len(order) else counts
        stays = _repeated(counts) & (not last)
        self.hashes, self.counts = hashes[stays], counts[stays]
        return pd.DataFrame({"hash": hashes[~stays].view(np.int64), "n": counts[~stays]})


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def _repeated(counts: np.ndarray) -> np.ndarray:
    """Which entries stay in a task: counted more than once, and at most ``HELD``."""
    least = np.partition(counts, -HELD)[-HELD] if len(counts) > HELD else 1
    return counts > least


def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the hashes of all words and pairs of neighbouring words: ``hash``, ``n``."""
    hashes, tally = RangeHashes(seed=1), Tally()
    for batch in batches:
        languages = _language_values(batch["lang"])
        for _, starts, _, words, pieces, owners, _ in _words_of(batch["text"], hashes):
            own = languages[owners]
            yield from tally.add(mixed(hashes.of_phrases(words, 1) ^ own))
            if len(starts) > 1:
                pairs = mixed(hashes.of_phrases(words, 2) ^ own[:-1])
                yield from tally.add(pairs[pieces[1:] == pieces[:-1]])
        del batch  # before the next one is read
    yield tally.settled(last=True)


def _possible(words: np.ndarray, own: np.ndarray, pieces: np.ndarray, hashes: RangeHashes, frequent: HashFilter) -> Iterator[tuple]:
    """Yield each length with the hashes of all its phrases, and which of them lie in one
    piece and have only frequent pairs."""
    possible = np.ones(len(words), bool)
    for length in range(1, min(LONGEST, len(words)) + 1):
        count = len(words) - length + 1
        found = mixed(hashes.of_phrases(words, length) ^ own[:count])
        if length == 2:
            paired = (pieces[1:] == pieces[:-1]) & frequent.holds(found)
        if length > 1:
            possible = possible[:count] & paired[length - 2 :]
        yield length, found, possible


def count_longer(pairs: HashFilter):
    """Count the hashes of phrases of three words or more whose pairs are frequent."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, tally = RangeHashes(seed=1), Tally()
        for batch in batches:
            languages = _language_values(batch["lang"])
            for _, _, _, words, pieces, owners, _ in _words_of(batch["text"], hashes):
                for length, found, possible in _possible(words, languages[owners], pieces, hashes, pairs):
                    if length > 2:
                        yield from tally.add(found[possible])
            del batch
        yield tally.settled(last=True)

    return count


def _phrases_in(batch: pd.DataFrame, hashes: RangeHashes, checks: RangeHashes, pairs: HashFilter, longer: HashFilter) -> Iterator[list]:
    """Yield columns of occurrences: hash, check, number of words, count, origin, start, length."""
    languages = _language_values(batch["lang"])
    origins = batch["origin"].to_numpy()
    for data, starts, ends, words, pieces, owners, shift in _words_of(batch["text"], hashes):
        others = checks.of_words(data, starts, ends)
        own = languages[owners]
        for length, found, possible in _possible(words, own, pieces, hashes, pairs):
            chosen = np.flatnonzero(possible)
            if length != 2:
                chosen = chosen[(longer if length > 2 else pairs).holds(found[chosen])]
            last = chosen + length - 1
            yield [
                found[chosen],
                mixed(checks.of_phrases(others, length)[chosen] ^ own[chosen]),
                np.full(len(chosen), length, np.int8),
                np.ones(len(chosen), np.int64),
                origins[owners[chosen]],
                (starts[chosen] + shift[chosen]).astype(np.int32),
                (ends[last] - starts[chosen]).astype(np.int32),
            ]


def count_phrases(pairs: HashFilter, longer: HashFilter):
    """Count the phrases that pass the filters, each with a pointer to one occurrence."""

    def added_up(held: list) -> list[np.ndarray]:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        order = np.lexsort((columns[1], columns[0]))
        firsts = _firsts(columns[0][order], columns[1][order])
        counts = np.add.reduceat(columns[3][order], firsts) if len(order) else columns[3]
        columns = [c[order[firsts]] for c in columns]
        return [*columns[:3], counts, *columns[4:]]

    def rows(columns: list[np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(dict(enumerate([columns[0].view(np.int64), columns[1].view(np.int64), *columns[2:]])))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, checks = RangeHashes(seed=1), RangeHashes(seed=2)
        held, size = [], 0
        for batch in batches:
            for columns in _phrases_in(batch, hashes, checks, pairs, longer):
                held.append(columns)
                size += len(columns[0])
                if size >= HELD:
                    columns = added_up(held)
                    stays = _repeated(columns[3])
                    yield rows([c[~stays] for c in columns])
                    held, size = [[c[stays] for c in columns]], 0
            del batch
        if held:
            yield rows(added_up(held))

    return count


def filter_of(counts: DataFrame, least: int) -> HashFilter:
    """The filter of the hashes counted at least ``least`` times. Its 8 MB pass the driver."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    frequent = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = frequent.select(F.shiftright(place, ROW_BITS).alias("row"), place.bitwiseAND(2**ROW_BITS - 1).alias("bit"))
    return HashFilter([tuple(r) for r in bits.groupBy("row").agg(F.bitmap_construct_agg("bit")).collect()])


def frequent_phrases(documents: DataFrame, least: int) -> DataFrame:
    """All phrases of one to five words that occur at least ``least`` times in a language:
    ``lang``, ``phrase``, ``words``, ``n``."""
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).withColumn("origin", F.xxhash64("lang", "text"))
    pairs = filter_of(texts.select("lang", "text").mapInPandas(count_pairs, HASH_COUNTS), least)
    longer = filter_of(texts.select("lang", "text").mapInPandas(count_longer(pairs), HASH_COUNTS), least)
    counts = texts.mapInPandas(count_phrases(pairs, longer), PHRASE_COUNTS)
    pointer = F.struct("origin", "start", "length")
    found = counts.groupBy("hash", "check").agg(
        F.sum("n").alias("n"), F.first("words").alias("words"), F.min(pointer).alias("first"), F.max(pointer).alias("last")
    )
    found = saved(found.where(F.col("n") >= least))
    # Copies of a text share their origin; one of them is enough.
    wanted = found.select("hash", "check", "words", "n", F.explode(F.array("first", "last")).alias("at")).distinct()
    origins = wanted.select("at.origin").distinct()
    sources = texts.join(origins, "origin", "left_semi").groupBy("origin").agg(F.first("lang").alias("lang"), F.first("text").alias("text"))
    occurrence = F.substring("text", F.col("at.start") + 1, F.col("at.length")).cast("string")
    lowered = F.translate(occurrence, string.ascii_uppercase, string.ascii_lowercase)
    read = wanted.join(sources, F.col("at.origin") == F.col("origin")).select(
        "hash", "check", "words", "n", "lang", F.regexp_replace(lowered, "[ \t]+", " ").alias("phrase")
    )
    same = read.groupBy("hash", "check").agg(
        *[F.first(c).alias(c) for c in ("words", "n")], F.min(F.struct("lang", "phrase")).alias("one"), F.max(F.struct("lang", "phrase")).alias("other")
    )
    differ = F.raise_error(F.lit("two phrases share both hashes"))
    checked = F.when(F.col("one") == F.col("other"), F.col("one")).otherwise(differ.cast("struct<lang:string,phrase:string>"))
    return same.select("words", "n", checked.alias("one")).select("one.lang", "one.phrase", "words", "n")


def word_totals(documents: DataFrame) -> DataFrame:
    """The number of words in each language: ``lang``, ``total``."""
    text = F.coalesce("text", F.lit(""))
    marks = F.regexp_count(text, F.lit(r"[^ \t.,;:!?\n-\r]++"))
    return documents.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(F.sum(marks).alias("total"))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """Each language's best phrases: ``lang``, ``rank``, ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of the parts at its weakest cut, the language's words ``n`` and
    ``score``, the whole part of 1000*a*n / (l*r).

    Phrases that occur only inside a longer one are left out.
    """
    found = saved(frequent_phrases(documents, least))
    candidates = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    def part(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    # Longer phrases, each with every shorter one of two words or more inside it.
    spans = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), s -> struct(s, m))))")
    inside = candidates.where("words > 2").select("lang", "a", "parts", F.explode(spans).alias("span"))
    inside = inside.select("lang", part(F.col("span.s"), F.col("span.m")).alias("phrase"), "a")
    covered = inside.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    kept = candidates.join(covered, ["lang", "phrase"], "left").where("covered is null or covered < a").drop("covered")

    cuts = kept.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.join(word_totals(documents), "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "total")}
    score = F.expr("(1000 * exact_a * exact_total) div (exact_l * exact_r)")
    scored = cuts.withColumns({f"exact_{c}": value for c, value in exact.items()}).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", *[f"cut.{c}" for c in ("a", "l", "r", "n", "score")])


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of all ``documents``."""
    return collocations(read_table(spark, root, "documents"))
