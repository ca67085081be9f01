"""How often each 64-bit key occurs in a whole corpus, known beside every key.

Shuffling one row per key is slow for billions of keys, so keys travel packed:
a *chunk* is one row with the keys of some thousand documents. Every chunk is
reduced to its distinct keys and their counts (a key that a third of all
documents hold therefore arrives once per chunk), cut into ranges of key
values, and each range is counted on its own. The levels go back to the chunk.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_RANGE = 1 << 20
CHUNK_KEYS = 1 << 20


def chunk_id() -> int:
    """A new id for a chunk; the chunk is written before anything refers to it."""
    return uuid.uuid4().int >> 65


def with_key_levels(chunks: DataFrame) -> DataFrame:
    """Add ``levels`` to written rows of ``(chunk, keys, ...)``.

    ``keys`` is packed unsigned 64-bit numbers. ``levels`` has one byte for each
    distinct key of the chunk in ascending order: 0 when the key occurs once in
    all chunks together, else the whole part of the count's binary logarithm.
    Chunks without keys are left out.
    """
    filled = chunks.filter(F.length("keys") > 0)
    total = filled.agg(F.sum(F.length("keys") / 8)).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(total, 1) / KEYS_PER_RANGE)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["keys"], strict=True):
                keys, counts = np.unique(np.frombuffer(packed.as_buffer(), np.uint64), return_counts=True)
                counts = np.minimum(counts, 65535).astype(np.uint16)
                part = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
                at = np.flatnonzero(np.diff(part, prepend=part[0] + np.uint64(1)))
                ends = np.append(at[1:], len(keys))
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([chunk] * len(at), pa.int64()),
                    "part": pa.array(part[at].astype(np.int64)),
                    "keys": pa.array([keys[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary()),
                    "counts": pa.array([counts[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary()),
                })

    def count(group: pa.Table) -> pa.Table:
        packed = group["keys"].to_pylist()
        keys = np.frombuffer(b"".join(packed), np.uint64)
        counts = np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint16)
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[0]]))
        sums = np.add.reduceat(counts[order].astype(np.int64), first)
        level = np.empty(len(keys), np.uint8)
        level[order] = np.repeat(np.log2(sums).astype(np.uint8), np.diff(np.append(first, len(keys))))
        ends = np.cumsum([len(x) // 8 for x in packed])
        return pa.table({
            "chunk": group["chunk"],
            "part": group["part"],
            "levels": pa.array([x.tobytes() for x in np.split(level, ends[:-1])], pa.binary()),
        })

    cuts = filled.select("chunk", "keys").mapInArrow(cut, "chunk long, part long, keys binary, counts binary")
    counted = cuts.groupBy("part").applyInArrow(count, "chunk long, part long, levels binary")
    joined = counted.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "levels"))).alias("_levels"))
    # a chunk has a bounded number of keys, so its list of ranges is bounded too
    return filled.join(joined, "chunk").withColumn("levels", F.col("_levels.levels")).drop("_levels")


def levels_of(keys: np.ndarray, levels: pa.Scalar) -> np.ndarray:
    """The level of every key of a chunk, in the chunk's own order."""
    _, place = np.unique(keys, return_inverse=True)
    return np.frombuffer(b"".join(levels.as_py()), np.uint8)[place]
