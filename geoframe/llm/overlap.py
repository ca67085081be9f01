"""Verbatim benchmark passages in training documents, by suffix arrays.

The documents of an Arrow batch form a shard. Words that no benchmark text uses
end any match, so a shard keeps only the runs of words that benchmark texts do
use, which is a small part of it, and sorts the suffixes of those runs. Every
window of every benchmark text is then binary-searched in the sorted suffixes;
its matches are one range of them, and each gives a document and a position.
Matches of neighbouring windows join to the longest verbatim match.

Benchmark texts are a query set: they are read in blocks of bounded size, and
every block is searched in all documents. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoframe.llm.words import ALNUM_FOLDED, hash_words

WINDOW = 10
BLOCK_BYTES = 16_000_000  # benchmark text held by a task at once


class Windows(NamedTuple):
    """Distinct windows of a block of benchmark texts, as rows of word numbers."""

    vocabulary: np.ndarray  # ascending word hashes; word number k stands at k - 1
    words: np.ndarray  # one row per window, padded with 0
    sizes: np.ndarray  # words per window
    owner_at: np.ndarray  # owners of window i: owner_at[i] to owner_at[i + 1]
    owners: np.ndarray  # (text number, first word) of each place a window stands at
    names: list[str]  # item_id of each text


def benchmark_windows(items: pa.Table) -> Windows:
    """All windows of WINDOW words; a shorter text that has words is one window."""
    texts = items["text"].combine_chunks()
    hashes, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in hash_words(texts, ALNUM_FOLDED):
        bounds.append(block.bounds[1:] + sum(map(len, hashes)))
        hashes.append(block.hashes)
    hashes, bounds = np.concatenate(hashes), np.concatenate(bounds)
    vocabulary, number = np.unique(hashes, return_inverse=True)
    number = np.append(number + 1, np.zeros(WINDOW, np.int64)).astype(np.int32)
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(count)), np.where(count > 0, np.maximum(count - WINDOW + 1, 1), 0))
    first = np.arange(len(text)) - np.searchsorted(text, text)
    size = np.minimum(count[text], WINDOW)
    place = bounds[:-1][text] + first
    rows = np.stack([np.where(k < size, number[place + k], 0) for k in range(WINDOW)], axis=1)
    words, which = np.unique(rows, axis=0, return_inverse=True)
    which = which.ravel()
    order = np.argsort(which, kind="stable")
    names = ["" if x is None else str(x) for x in items["item_id"].to_pylist()]
    at = np.searchsorted(which[order], np.arange(len(words) + 1))
    return Windows(vocabulary, words, (words > 0).sum(axis=1), at, np.stack([text, first], axis=1)[order], names)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` words or more, by prefix doubling."""
    rank, step = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while step < depth:
        after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))[: len(rank)]
        key = rank * (int(rank.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0) + 1
        rank[order] = new
        step *= 2
    return order


def search(words: np.ndarray, suffixes: np.ndarray, queries: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all queries at once: how many suffixes sort before each (``after``: or start with it)."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(suffixes))
    padded = np.append(words, np.zeros(WINDOW, words.dtype))
    columns = np.arange(WINDOW)
    inside = columns < sizes[:, None]
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) // 2
        difference = np.where(inside[open_], padded[suffixes[middle][:, None] + columns] - queries[open_], 0)
        first = difference[np.arange(len(open_)), (difference != 0).argmax(axis=1)]
        up = first <= 0 if after else first < 0
        low[open_[up]] = middle[up] + 1
        high[open_[~up]] = middle[~up]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


def _union(spans: np.ndarray) -> np.ndarray:
    """Merge (first, last) rows that overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], axis=1)


class Match(NamedTuple):
    spans: np.ndarray
    texts: np.ndarray
    longest: int


def find_matches(texts: pa.Array, test: Windows) -> tuple[np.ndarray, dict[int, Match]]:
    """Words per text, and for texts with matches the word spans, benchmark texts and longest match."""
    counts, kept, place = np.zeros(len(texts), np.int64), [], []
    least = int(test.sizes.min(initial=WINDOW))
    total = 0
    low_bits = np.zeros(1 << 16, bool)
    low_bits[(test.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    for block in hash_words(texts, ALNUM_FOLDED):
        counts[block.first : block.first + len(block.bounds) - 1] = np.diff(block.bounds)
        maybe = np.flatnonzero(low_bits[(block.hashes & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(test.vocabulary, block.hashes[maybe]), max(len(test.vocabulary) - 1, 0))
        known = test.vocabulary[at] == block.hashes[maybe] if len(maybe) else np.zeros(0, bool)
        maybe, at = maybe[known], at[known]
        if len(maybe):
            text = np.searchsorted(block.bounds, maybe, "right")
            new = np.append(True, (np.diff(maybe) != 1) | (np.diff(text) != 0))
            run = np.cumsum(new) - 1
            long = np.bincount(run)[run] >= least
            # a 0 before each run ends the matches of the run before it
            gaps = np.flatnonzero(new[long])
            kept.append(np.insert((at[long] + 1).astype(np.int32), gaps, 0))
            place.append(np.insert(maybe[long] + total, gaps, -1))
        total += len(block.hashes)
    found: dict[int, Match] = {}
    if not kept or not len(test.words):
        return counts, found
    words, place = np.concatenate(kept), np.concatenate(place)
    suffixes = suffix_array(words, WINDOW)
    low = search(words, suffixes, test.words, test.sizes, after=False)
    high = search(words, suffixes, test.words, test.sizes, after=True)
    starts = place[suffixes[_ranges(low, high)]]
    window = np.repeat(np.arange(len(low)), high - low)
    if not len(window):
        return counts, found
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, starts, "right")
    owners = _ranges(test.owner_at[window], test.owner_at[window + 1])
    hit = np.repeat(np.arange(len(window)), test.owner_at[window + 1] - test.owner_at[window])
    item, first = test.owners[owners, 0], test.owners[owners, 1]
    # windows that follow each other in both texts are one longer match
    order = np.lexsort((starts[hit], starts[hit] - first, item, text[hit]))
    follows = np.append(False, (np.diff(starts[hit][order]) == 1) & (np.diff(first[order]) == 1) & (np.diff(item[order]) == 0) & (np.diff(text[hit][order]) == 0))
    opened = np.flatnonzero(~follows)
    length = np.diff(np.append(opened, len(order))) - 1 + test.sizes[window[hit[order[opened]]]]
    for row, a, b in _groups(text[hit][order[opened]]):
        begin = starts[hit[order[opened[a:b]]]] - (ends[row] - counts[row])
        found[row] = Match(_union(np.stack([begin, begin + length[a:b]], axis=1)), np.unique(item[order[opened[a:b]]]), int(length[a:b].max()))
    return counts, found


def _groups(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    at = np.flatnonzero(np.diff(values, prepend=-1))
    return zip(values[at].tolist(), at.tolist(), np.append(at[1:], len(values)).tolist(), strict=True)


def _searcher(test: Windows, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = find_matches(batch["text"], test)
            longest, spans, items = (batch[c].to_pylist() for c in ("longest", "spans", "items"))
            for row, match in found.items():
                before = [[s["first"], s["last"]] for s in spans[row]]
                merged = _union(np.concatenate([np.array(before, np.int64).reshape(-1, 2), match.spans]))
                spans[row] = [{"first": a, "last": b} for a, b in merged.tolist()]
                items[row] = sorted({*items[row], *(test.names[i] for i in match.texts.tolist())})
                longest[row] = max(longest[row], match.longest)
            new = {"n_words": counts, "longest": longest, "spans": spans, "items": items}
            columns = [pa.array(new[c], batch.schema.field(c).type) if c in new else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Where benchmark texts stand verbatim in each document.

    Returns for every row of ``docs`` the columns ``keep`` (default: doc_id),
    then ``n_words``; ``longest``, the words of the longest match; ``spans``, the
    word ranges covered by matches (``last`` exclusive); and ``items``, the
    item_ids found, as ascending strings. Words are runs of letters and digits
    (all non-ASCII characters count as letters), with A-Z lower-cased. A match is
    any run of ten words of a benchmark text, or the whole of a shorter one.
    Null and empty texts, on either side, match nothing. A null item_id is
    reported as an empty string; repeated ids count once. An empty benchmark
    leaves all documents without matches.
    """
    keep = ["doc_id"] if keep is None else keep
    # columns of docs may be called like the new ones, so they travel under other names
    names = {c: "text" if c == "text" else "_{}".format(i) for i, c in enumerate(keep)}
    others = [c for c in keep if c != "text"]
    start = [
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("longest"),
        F.array().cast("array<struct<first:bigint,last:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    ]
    rows = docs.select(*(F.col("`{}`".format(c)).alias(names[c]) for c in others), *start, "text")
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // BLOCK_BYTES))
    for part in range(parts):
        block = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        fields = list(rows.schema) if part < parts - 1 or "text" in keep else list(rows.schema)[:-1]
        rows = rows.mapInArrow(_searcher(benchmark_windows(block.toArrow()), [f.name for f in fields]), T.StructType(fields))
    return rows.select(*(F.col(names[c]).alias(c) for c in keep), "n_words", "longest", "spans", "items")


def hit_words() -> Column:
    """The number of words that ``spans`` covers."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
