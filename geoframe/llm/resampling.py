"""Draws documents that resemble a target collection, by importance resampling.

Words and word pairs are hashed into buckets. How much more frequent a bucket
is in the target than in the corpus is its gain, and a document's weight is the
mean gain of its features, looked up in one array. Adding Gumbel noise to the
weights and keeping the highest sums draws without replacement in proportion to
the weights' exponentials.

The cut between drawn and undrawn is found without sorting the corpus. In each
step every partition reports the median of the keys that are still in question.
The median of those, weighted by how many keys each stands for, has at least a
quarter of all open keys on either side, so at least that share drops out. Only
the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoframe.session import Workspace

BUCKETS = 10_000
SCALE = 1000  # gains, weights and scores are whole thousandths
FEW_KEYS = 1000  # so many open keys are sorted instead of halved further

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_ORDER = ("score", "doc_id", "row")


def feature_buckets(text: bytes) -> np.ndarray:
    """The bucket of each word and of each pair of neighbouring words; words are ASCII letters, digits and non-ASCII characters."""
    words = text.translate(_LOWER).split()
    plain = list(map(crc32, words))
    pairs = list(map(crc32, map(b" ".__add__, words[1:]), plain))  # continues the sum of the word before
    return (np.array(plain + pairs, np.uint32) % BUCKETS).astype(np.uint16)


def _with_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features``: packed bucket numbers of each row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            packed = [feature_buckets(t.as_buffer().to_pybytes()).tobytes() if t.is_valid else b"" for t in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, features binary")


def _bucket_counts(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs; the driver gets one row per bucket, whatever the size of the data."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed.as_buffer(), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    found = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's share in the target over its share in the corpus, both smoothed by one."""
    corpus_size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * corpus_size / ((s + 1.0) * target_size) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def _with_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(packed.as_buffer(), np.uint16) for packed in batch["features"]]
            weights = [int(gains[b].sum()) // len(b) if len(b) else 0 for b in buckets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(b) for b in buckets], pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_features", "weight"]
            )

    return features.mapInArrow(run, "doc_id long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the doc_id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit("{}:".format(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log(uniform))).cast("long")


def _ahead(key: tuple[int, int, int]) -> Column:
    """Whether a row comes before ``key``: a higher score, then a smaller doc_id, then a smaller row number."""
    score, doc_id, row = key
    later = (F.col("doc_id") < doc_id) | ((F.col("doc_id") == doc_id) & (F.col("row") < row))
    return (F.col("score") > score) | ((F.col("score") == score) & later)


def _medians(keys: DataFrame) -> list[tuple[int, tuple[int, int, int]]]:
    """Of each partition with keys, how many it has and the middle one; a partition holds 24 bytes per key."""

    def middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*((b[name].to_numpy() for name in _ORDER) for b in batches), strict=True)]
        if columns and len(columns[0]):
            score, doc_id, row = columns
            at = np.lexsort((row, doc_id, -score))[len(score) // 2]
            yield pa.RecordBatch.from_pylist([{"n": len(score), "score": int(score[at]), "doc_id": int(doc_id[at]), "row": int(row[at])}])

    return [(r[0], tuple(r[1:])) for r in keys.mapInArrow(middle, "n long, score long, doc_id long, row long").collect()]


def weighted_median(medians: list[tuple[int, tuple[int, int, int]]]) -> tuple[int, int, int]:
    """The key at which half of all counted keys is reached, going by the medians' order."""
    half, seen = sum(n for n, _ in medians) / 2, 0
    for n, key in sorted(medians, key=lambda m: (-m[1][0], *m[1][1:])):
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def cutoff_key(keys: DataFrame, n: int) -> tuple[int, int, int]:
    """The ``n``-th of all rows of ``keys(score, doc_id, row)`` in drawing order; every key occurs once."""
    behind, ahead = F.lit(True), F.lit(True)  # the open keys lie between two earlier pivots
    left, wanted = keys.count(), n
    while left > FEW_KEYS:
        open_ = keys.filter(behind & ahead)
        pivot = weighted_median(_medians(open_))
        before = open_.filter(_ahead(pivot)).count()
        if wanted == before + 1:
            return pivot
        if wanted <= before:
            ahead, left = _ahead(pivot), before
        else:
            behind, left, wanted = ~_ahead(pivot), left - before, wanted - before
    few = keys.filter(behind & ahead).orderBy(F.desc("score"), "doc_id", "row").limit(wanted)
    return tuple(few.collect()[-1])


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, favouring those like ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` only ``text``; other
    columns are ignored. Returns one row per row of ``docs``: ``doc_id,
    n_features, weight, score`` and ``rank``, which counts the drawn ones from
    the highest score on and is null for the rest. Equal scores go by doc_id,
    null ones last, and repeated rows in the order in which they are stored.
    Null and empty texts have no features and weight 0; an empty target makes
    rare words weigh more.
    """
    spark, own = docs.sparkSession, Workspace(docs.sparkSession)
    features = own.write(_with_features(docs), "features")
    wanted = _with_features(target.select(F.lit(None).alias("doc_id"), "text"))
    gains = bucket_gains(_bucket_counts(features), _bucket_counts(wanted))
    scored = _with_weights(features, gains).withColumns({"score": F.col("weight") + gumbel_noise(seed), "row": F.monotonically_increasing_id()})
    scored = own.write(scored, "scores")
    own.drop(features)

    # a document of w words has 2 w - 1 features
    drawable = F.col("n_features") >= 2 * min_words - 1
    last = (1 << 63) - 1  # null doc_ids come last
    keys = scored.filter(drawable).select("score", F.coalesce("doc_id", F.lit(last)).alias("doc_id"), "row")
    n = percent * keys.count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if n == 0:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    cut = cutoff_key(keys, n)
    place = F.struct(F.coalesce("doc_id", F.lit(last)).alias("doc_id"), "row")
    at_cut = F.struct(F.lit(cut[1]).alias("doc_id"), F.lit(cut[2]).alias("row"))
    drawn = drawable & ((F.col("score") > cut[0]) | ((F.col("score") == cut[0]) & (place <= at_cut)))

    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    winners = scored.filter(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
    winners = own.write(winners.withColumn("at", F.monotonically_increasing_id()), "winners")
    # ids count up within each partition from a multiple of 2^33, and partitions are in order
    part = F.shiftright("at", 33)
    sizes = sorted(winners.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    starts = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before, strict=False)], "part long, before long")
    ranked = winners.join(F.broadcast(starts), part == F.col("part"))
    ranked = ranked.select(*result, (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))
    return ranked.unionByName(scored.filter(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))
