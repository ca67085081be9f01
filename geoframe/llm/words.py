"""Words of whole texts as 64-bit hashes, for many texts at once.

The hash of a word is a sum of one random number per byte value times one per
position (multilinear hashing modulo 2^64), mixed at the end, so numpy can
compute it for a whole block of texts without a Python step per word. Two
given words collide with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000  # text is hashed in pieces of about this size, each taking some forty times its room


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def byte_table(is_word: np.ndarray, fold_case: bool) -> np.ndarray:
    """For each byte value its hash number, or 0 for bytes that separate words."""
    table = odd_numbers(256, 1)
    if fold_case:
        table[65:91] = table[97:123]
    return np.where(is_word, table, np.uint64(0))


_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_ALNUM = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
SPACED = byte_table(~_SPACE, fold_case=False)  # runs without ASCII white space, as written
SPACED_FOLDED = byte_table(~_SPACE, fold_case=True)  # the same with A-Z lower-cased
ALNUM_FOLDED = byte_table(_ALNUM, fold_case=True)  # runs of ASCII letters and digits and all non-ASCII characters


class Words(NamedTuple):
    """Words of the texts ``first`` to ``first + len(bounds) - 2`` of a column."""

    first: int
    hashes: np.ndarray  # one per word
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, nulls as empty, and where each text starts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each; a longer text is a range of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def _hash_piece(value: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some texts' byte numbers, and how many words start before each of the texts' ``edges``."""
    inside = value != 0
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    at = edges[:-1][edges[:-1] < edges[1:]]
    starting[at] = inside[at]
    starts = np.flatnonzero(starting)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
    value = value[starts[0] :]
    spans = np.diff(np.append(starts - starts[0], len(value)))
    place = np.arange(len(value)) - np.repeat(starts - starts[0], spans)
    hashes = mix(np.add.reduceat(value * odd_numbers(int(spans.max()) + 1, 2)[place], starts - starts[0]))
    return hashes, np.searchsorted(starts, edges)


def _pieces(data: np.ndarray, table: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The byte numbers of one long text, cut between words; a word longer than ``size`` stays whole."""
    at = 0
    while at < len(data):
        end = at + size
        while end < len(data) and table[data[end]]:
            end += 1
        yield table[data[at:end]]
        at = end


def hash_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Hash the words of every text, block by block; ``table`` says which bytes make words."""
    data, offsets = text_bytes(texts)
    for lo, hi in blocks(offsets):
        part = data[offsets[lo] : offsets[hi]]
        if hi == lo + 1 and len(part) > BLOCK_BYTES:
            hashes = np.concatenate([_hash_piece(value, np.array([0, len(value)]))[0] for value in _pieces(part, table, BLOCK_BYTES)])
            yield Words(lo, hashes, np.array([0, len(hashes)]))
        else:
            yield Words(lo, *_hash_piece(table[part], offsets[lo : hi + 1] - offsets[lo]))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, for every start that has that many words after it."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(odd_numbers(size, 3)):
        total += hashes[k : k + n] * factor
    return mix(total)
