"""Token counts of a byte-level BPE tokenizer, without merging most words.

The vocabulary is searched once for the strings that the tokenizer encodes
alone as a single token. Texts are cut into pre-tokens; those strings then
count 1 each at the cost of a lookup, and only the other pre-tokens are merged,
each distinct one once per batch of texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableload.llm.storage import read_table, unused_name

LIMIT = 1024
#: Merged pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 500_000

#: The tokenizer's split pattern: contractions, letters, numbers, other marks, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
EXACT = regex.compile(PATTERN)
#: Leaves a pre-token whole when it is merged.
UNSPLIT = r"(?s).+"
#: The same for the standard library, which is three times as fast but has no
#: Unicode categories.
PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Where the two may differ: separators that aren't white space in Unicode, and
#: numbers other than decimal digits, which are Latin-1 fractions and powers or
#: lie beyond U+0900.
DIFFERING = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0900-\U0010ffff]")


def pre_tokens(text: str) -> list[str]:
    return (EXACT if DIFFERING.search(text) else PLAIN).findall(text)


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes as: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens of whole texts as the ``tokenizers`` library does, with
    special strings inside a text read as special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = json.load(file)
        if self.definition["pre_tokenizer"]["type"] != "ByteLevel" or self.definition.get("normalizer"):
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        special = {t["content"]: t["id"] for t in self.definition["added_tokens"]}
        longest_first = sorted(special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first))) if special else None
        letters = byte_letters()
        vocabulary = self.definition["model"]["vocab"]
        self.ranks = {bytes(map(letters.__getitem__, s)): n for s, n in vocabulary.items() if s not in special}
        self.merger = tiktoken.Encoding("merges", pat_str=UNSPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.single = self.single_tokens(path)
        self.counts = dict(self.single)

    def single_tokens(self, path: str) -> dict[str, int]:
        """The vocabulary strings that are one pre-token and, as the tokenizer
        itself shows, one token alone."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        texts = []
        for entry in self.ranks:
            try:
                text = entry.decode("utf-8")
            except UnicodeDecodeError:
                continue  # part of a character
            if EXACT.fullmatch(text):
                texts.append(text)
        encoded = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
        return {text: 1 for text, e in zip(texts, encoded, strict=True) if len(e) == 1}

    def cut(self, text: str) -> tuple[int, list[str]]:
        """The special tokens in a text, counted, and its pre-tokens."""
        if self.special is None or not self.special.search(text):
            return 0, pre_tokens(text)
        parts = self.special.split(text)
        return len(parts) - 1, list(chain.from_iterable(map(pre_tokens, parts)))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self.counts) > len(self.single) + REMEMBERED:
            self.counts = dict(self.single)
        cut = [self.cut(text) for text in texts]
        for word in set().union(*(words for _, words in cut)) - self.counts.keys():
            self.counts[word] = len(self.merger.encode_ordinary(word))
        return [special + sum(map(self.counts.__getitem__, words)) for special, words in cut]


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The worker's counter for a tokenizer file, made once."""
    return TokenCounter(path)


def with_token_count(documents: DataFrame, tokenizer: str, column: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; a null text has none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(tokenizer)
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.Series([n for i in range(0, len(texts), 500) for n in tokens.count(texts[i : i + 500])], dtype="int64")

    return documents.withColumn(column, count("text"))


def count_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``LIMIT``
    tokens. ``tokenizer`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    name = unused_name(documents, "n_tokens")
    return with_token_count(documents, path, name).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(name).alias("n_tokens"), (F.col(name) > LIMIT).alias("over_limit"),
    )
