"""Finds stretches of words that repeat with a fixed period, such as looping text.

Two suffixes of a text that share ``l`` words and start ``d <= l`` words apart
mark a stretch of period ``d``. To find all such stretches, suffixes are sorted
and those next to each other are united into classes, longest common prefix
first (as Kruskal's algorithm takes edges by weight). Each class keeps its start
positions in order. When two classes meet at length ``l``, only positions that
become neighbours need a look: if they lie close enough, they give a run whose
length is ``l + d``.

Sorting is by prefix doubling over the words of many texts at once. Words get
numbers of their own in each text, so nothing is shared between texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_WORDS = 1 << 18  # words whose suffixes are sorted together; a longer text is a block of its own

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_ADDED = [("n_words", T.LongType()), ("runs", T.ArrayType(_RUN)), ("collapsed", T.StringType())]


def sorted_suffixes(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes that may share ``shared`` words with another, in sorted order, and classes.

    ``words`` are numbers of at least 0. Suffixes of one class (one number per
    start) have their first words in common: as many as the largest power of
    two that is not above ``shared``.
    """
    n = len(words)
    rank = np.empty(n, np.int64)  # where the suffixes that are equal so far begin in the sorted order
    open_ = np.argsort(words, kind="stable")  # suffixes that are not alone in their class yet
    places, key, size = np.arange(n), words[open_], 1  # their places in the sorted order; ``size`` words are compared
    while True:
        first = np.flatnonzero(np.diff(key, prepend=-1))
        spans = np.diff(np.append(first, len(key)))
        rank[open_] = np.repeat(places[first], spans)
        still = np.repeat(spans > 1, spans)
        open_, places = open_[still], places[still]
        if size <= shared < 2 * size:
            chosen, classes = open_, rank.copy()
        if not len(open_):
            break
        after = open_ + size
        key = rank[open_] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        open_, key, size = open_[by_key], key[by_key], 2 * size
    if 2 * size <= shared:  # every suffix stands alone already
        return open_, rank
    return chosen[np.argsort(rank[chosen])], classes


def common_prefixes(words: list[int], starts: np.ndarray, classes: np.ndarray) -> list[int]:
    """For each of the sorted suffixes, how many words it shares with the one before it.

    Goes through the text from left to right: a suffix shares at most one word
    less than the suffix that starts one word earlier.
    """
    n, at = len(words), np.argsort(starts)
    places = starts[at].tolist()
    earlier = np.where(at > 0, starts[at - 1], -1)
    related = (earlier >= 0) & (classes[earlier] == classes[starts[at]])
    shared, found, last = 0, [0] * len(places), -2
    for place, i, j, close in zip(at.tolist(), places, earlier.tolist(), related.tolist(), strict=True):
        shared = shared - 1 if i == last + 1 and shared else 0
        last = i
        if not close:
            shared = 0
            continue
        while i + shared < n and j + shared < n and words[i + shared] == words[j + shared]:
            shared += 1
        found[place] = shared
    return found


def periodic_runs(numbers: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of at least ``min_length`` words and ``min_repeats`` periods, by start."""
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    enough = min(max(min_length, min_repeats * d) - d for d in range(1, max(min_length, 1) + 1))
    if len(numbers) <= enough:
        return []
    starts, classes = sorted_suffixes(numbers, enough)
    if not len(starts):
        return []
    words = numbers.tolist()
    shared = np.array(common_prefixes(words, starts, classes))
    edges = np.flatnonzero(shared >= enough)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    starts = starts.tolist()
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}  # start positions of each class, in order
    runs = []

    def root(i: int) -> int:
        path = []
        while i in parent:
            path.append(i)
            i = parent[i]
        parent.update(dict.fromkeys(path[:-1], i))
        return i

    for edge, length in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        one, other = root(edge - 1), root(edge)
        small, large = members.pop(one, None) or [starts[one]], members.pop(other, None) or [starts[other]]
        if len(small) > len(large):
            one, other, small, large = other, one, large, small
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            neighbours = []
            if at and (i == 0 or small[i - 1] < large[at - 1]):
                neighbours.append((large[at - 1], position))
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                neighbours.append((position, large[at]))
            for left, right in neighbours:
                period = right - left
                whole = length + period
                if whole >= min_length and whole >= min_repeats * period and (left == 0 or words[left - 1] != words[right - 1]):
                    runs.append((left, whole, period))
        if len(small) * 16 < len(large):
            for position in small:
                large.insert(bisect_left(large, position), position)
        else:
            large = sorted(large + small)  # both are in order already, so this merges them
        parent[one] = other
        members[other] = large
    return sorted(runs)


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of every text, in blocks of texts."""
    block, held = [], 0
    for text in texts:
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []  # splits at ASCII white space alone
        block.append(words)
        held += len(words)
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, col: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to ``docs``.

    Words are runs of characters other than ASCII white space. ``runs`` lists
    ``start, length, period`` in words, by start and then period, of every
    stretch that repeats its smallest period ``min_repeats`` times or more, has
    at least ``min_length`` words and cannot be made longer. ``collapsed`` joins
    by single spaces the words that are left when each run keeps only its first
    period. Null and empty texts have no words and no runs, and an empty
    ``collapsed``. All other columns and repeated rows stay; columns with the
    new names are replaced.
    """
    added = {name for name, _ in _ADDED}
    docs = docs.select(*(F.col("`{}`".format(c)) for c in docs.columns if c.lower() not in added))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in _blocks(batch[col].cast(pa.large_binary())):
                numbers, base, bounds = [], 0, [0]
                for words in block:
                    own = {word: base + i for i, word in enumerate(dict.fromkeys(words))}
                    numbers.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
                    base += len(own)
                    bounds.append(bounds[-1] + len(words))
                found: list[list[dict[str, int]]] = [[] for _ in block]
                gone: dict[int, np.ndarray] = {}
                runs = periodic_runs(np.concatenate(numbers), min_length, min_repeats)
                owners = np.searchsorted(bounds, [run[0] for run in runs], "right") - 1
                for text, (start, length, period) in zip(owners.tolist(), runs, strict=True):
                    start -= bounds[text]
                    found[text].append({"start": start, "length": length, "period": period})
                    gone.setdefault(text, np.zeros(len(block[text]), bool))[start + period : start + length] = True
                kept = [b" ".join(compress(words, ~gone[i]) if i in gone else words) for i, words in enumerate(block)]
                columns = [
                    pa.array([len(words) for words in block], pa.int64()),
                    pa.array(found, pa.list_(pa.struct([(f.name, pa.int64()) for f in _RUN]))),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ]
                part = batch.slice(row, len(block))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *(name for name, _ in _ADDED)])
                row += len(block)

    return docs.mapInArrow(search, T.StructType([*docs.schema, *(T.StructField(*field) for field in _ADDED)]))
