"""Hashes of all words and phrases of many texts at once, by prefix polynomials.

With sums[i] = v[0] + v[1]*b + ... + v[i-1]*b**(i-1), all modulo 2**64, the polynomial
of any range is (sums[end] - sums[start]) / b**start; an odd b has an inverse. One pass
over the bytes thus hashes every word, and one over the words every phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

# Texts are worked through in stretches of about this many bytes, which bounds memory.
STRETCH_BYTES = 1 << 18
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHashes:
    """One hash function of ranges; different seeds give independent functions."""

    def __init__(self, seed: int):
        numbers = np.arange(1, 258, dtype=np.uint64) + np.uint64(seed * 1000)
        numbers = mixed(numbers * np.uint64(0x9E3779B97F4A7C15))
        self.byte_values = numbers[:256]
        self.base = int(numbers[256]) // 8 * 8 + 5
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _extend(self, count: int) -> None:
        if len(self.powers) < count:
            count = max(count, STRETCH_BYTES + STRETCH_BYTES // 8)
            steps = np.ones(count, np.uint64)
            steps[1:] = self.base
            self.powers = np.cumprod(steps)
            steps[1:] = pow(self.base, -1, 2**64)
            self.inverses = np.cumprod(steps)

    def of(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash ``values[start:end]`` for each range."""
        self._extend(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.of(self.byte_values[data], starts, ends)

    def of_phrases(self, words: np.ndarray, length: int) -> np.ndarray:
        """Hash ``length`` neighbouring words from each position on; needs as many words."""
        starts = np.arange(len(words) - length + 1)
        return self.of(words, starts, starts + length)


def byte_set(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


def word_bounds(data: np.ndarray, blanks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ``blanks``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~blanks[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def stretches(texts: Sequence[bytes], separator: re.Pattern) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Join texts to stretches of lower-case bytes, and cut long texts after a separator.

    Yields the bytes with, for each part of a text, its start there, the text's number
    and the part's start in that text. A line feed follows every part.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        start = 0
        while True:
            cut = separator.search(text, start + STRETCH_BYTES) if len(text) - start > STRETCH_BYTES else None
            end = cut.end() if cut else len(text)
            parts.append((number, start, text[start:end]))
            size += end - start
            if size >= STRETCH_BYTES:
                yield _joined(parts)
                parts, size = [], 0
            start = end
            if start >= len(text):
                break
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = LOWERED[np.frombuffer(b"\n".join([text for *_, text in parts]) + b"\n", np.uint8)]
    lengths = np.array([len(text) + 1 for *_, text in parts])
    numbers, starts = np.array([(number, start) for number, start, _ in parts]).T
    return data, np.cumsum(lengths) - lengths, numbers, starts
