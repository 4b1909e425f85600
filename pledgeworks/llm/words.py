"""Words of many texts at once: places and 64-bit hashes from whole byte arrays."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Multiplier of the polynomial word hash; odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a run of texts, in order."""

    hashes: np.ndarray  # uint64
    text: np.ndarray  # row of the text that holds the word
    starts: np.ndarray  # byte places in ``folded``
    ends: np.ndarray
    folded: np.ndarray  # the bytes, letters folded, 0 between words


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def folding(separators: str, lower: bool = True) -> np.ndarray:
    """Table from a byte to its folded form, 0 for the ASCII ``separators``."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[[ord(c) for c in separators]] = 0
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words are the longest runs of bytes that ``table`` does not map to 0.

    No word crosses from one text into the next. Equal words have equal
    hashes; unequal ones differ except by a 64-bit coincidence.
    """
    folded = table[data]
    inside = folded != 0
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none, folded)
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    hashes = np.add.reduceat(folded * up[:len(data)], starts) * down[starts]
    text = np.searchsorted(offsets, starts, side="right") - 1
    return Words(mixed(hashes), text, starts, ends, folded)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, valid)`` of the n words from each word on; invalid where the text ends before."""
    size = len(words.hashes)
    total, valid = np.zeros(size, np.uint64), np.zeros(size, bool)
    if size >= n:
        m, factor = size - n + 1, 1
        for k in range(n):
            total[:m] += words.hashes[k:k + m] * np.uint64(factor)
            factor = factor * BASE % (1 << 64)
        valid[:m] = words.text[:m] == words.text[n - 1:]
    return mixed(total), valid
