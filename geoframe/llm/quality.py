"""A quality score for documents, learned from labelled ones.

Each text is described by statistics of its characters, words and lines. Random
Fourier features turn these into an approximation of a Gaussian kernel, so a
linear ridge fit acts as a kernel method. Its normal equations are sums over
rows: every partition sends one small matrix, whatever its size. An isotonic
curve, fitted on a histogram, turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoframe.session import Workspace

FEATURES = 128  # random Fourier features
WIDTH = 3.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1.0
BINS = 400  # of the histogram for the calibration
THRESHOLD = 0.3

_UPPER, _LOWER, _DIGIT = range(65, 91), range(97, 123), range(48, 58)
_COMMON_MARKS = b".,;:'\"-()?"
STATISTICS = ("length", "word_length", "upper", "digits", "common_marks", "other_marks", "bars", "exclamations", "distinct_words", "repeated_words", "odd_endings", "line_words", "distinct_lines")


def statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for a whole text; an empty one has zeros and no repeats."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * 8 + [1.0, 0.0, 0.0, 0.0, 1.0]
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = counts[_UPPER].sum() + counts[_LOWER].sum() + counts[128:].sum() / 2 + 1
    common = counts[list(_COMMON_MARKS)].sum()
    marks = counts[33:127].sum() - counts[_UPPER].sum() - counts[_LOWER].sum() - counts[_DIGIT].sum()
    lines = [x for x in data.split(b"\n") if x]
    return [
        float(np.log1p(len(data))),
        float(np.log(len(data) / len(words))),
        counts[_UPPER].sum() / letters,
        counts[_DIGIT].sum() / letters,
        common / len(words),
        (marks - common) / len(words),
        counts[124] / len(words),
        counts[33] / len(words),
        len(set(words)) / len(words) ** 0.9,
        sum(map(bytes.__eq__, words[1:], words)) / len(words),
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / len(words),
        float(np.log(len(words) / len(lines))),
        len(set(lines)) / len(lines),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` for every row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([statistics(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, statistics array<double>")


class Model(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # calibration curve: raw scores, ascending
    chance: np.ndarray  # and the probability at each

    def features(self, values: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(size=(len(self.mean), FEATURES)) / WIDTH
        angles = np.clip((values - self.mean) / self.spread, -8, 8) @ directions + random.uniform(0, 2 * np.pi, FEATURES)
        return np.column_stack([np.ones(len(values)), np.sqrt(2 / FEATURES) * np.cos(angles)])

    def scores(self, values: np.ndarray) -> np.ndarray:
        raw = self.features(values) @ self.weights
        return np.interp(raw, self.raw, self.chance) if len(self.raw) else raw


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)


def isotonic(good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the share of good ones rises; returns the blocks' first bins and shares."""
    blocks: list[list[float]] = []
    for i, (g, n) in enumerate(zip(good, total, strict=True)):
        blocks.append([i, g, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            _, g, n = blocks.pop()
            blocks[-1][1] += g
            blocks[-1][2] += n
    return np.array([b[0] for b in blocks], np.int64), np.array([b[1] / b[2] for b in blocks])


def fit(labelled: DataFrame) -> Model:
    """Fit the model on ``labelled(statistics, quality)``, quality being 0 or 1.

    All rows count. Without rows, every score is 0.5.
    """
    width = len(STATISTICS)
    sums = labelled.agg(F.count("*"), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    if not sums[0]:
        return Model(np.zeros(width), np.ones(width), np.append(0.5, np.zeros(FEATURES)), np.zeros(0), np.zeros(0))
    empty = np.zeros(0)
    start = Model(np.array(sums[1 : width + 1]), np.maximum(np.array(sums[width + 1 :]), 1e-6), empty, empty, empty)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = start.features(_matrix(batch))
            total += x.T @ np.column_stack([x, batch["quality"].to_numpy()])
        if total[0, 0]:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["row", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = np.array(group["sums"].to_pylist()).sum(axis=0)
        return pa.table({"row": group["row"][:1], "sums": pa.array([total.tolist()], pa.list_(pa.float64()))})

    kind = "row long, sums array<double>"
    solved = np.array(labelled.mapInArrow(equations, kind).groupBy("row").applyInArrow(add, kind).orderBy("row").toArrow()["sums"].to_pylist())
    penalty = np.diag(np.append(0.0, np.full(FEATURES, RIDGE)))
    fitted = start._replace(weights=np.linalg.solve(solved[:, :-1] + penalty, solved[:, -1]))

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip((fitted.scores(_matrix(batch)) + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch["quality"].cast(pa.int64())], ["bin", "quality"])

    bins = labelled.mapInArrow(raw, "bin long, quality long").groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("bin").toArrow()
    centre = (bins["bin"].to_numpy() + 0.5) * 2 / BINS - 0.5
    n = bins["n"].to_numpy().astype(float)
    first, chance = isotonic(bins["good"].to_numpy(), n)
    middle = np.add.reduceat(centre * n, first) / np.add.reduceat(n, first)
    return fitted._replace(raw=middle, chance=chance)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a hash of its id, never takes part in learning; nor does one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[Model, DataFrame]:
    """The model for ``docs`` and the written statistics of all of them.

    ``labels(doc_id, quality)`` marks good documents with 1 and bad ones with 0.
    Labels that are null or of unknown documents are ignored; where rows repeat
    an id, each pair counts.
    """
    own = Workspace(docs.sparkSession)
    known = own.write(with_statistics(docs), "statistics")
    marks = labels.filter("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
    labelled = own.write(known.filter(~held_out(F.col("doc_id"))).join(marks, "doc_id").select("statistics", "quality"), "labelled")
    return fit(labelled), known


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``score`` is the estimated probability of a good document, from the text
    alone; ``predicted`` is 1 from THRESHOLD on. Null texts score as empty ones.
    Other columns are ignored. See ``learn_quality`` for the labels.
    """
    model, known = learn_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.clip(model.scores(_matrix(batch)), 0, 1))], ["doc_id", "score"])

    scored = known.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score THRESHOLD or more."""
    model, _ = learn_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.array([statistics(t.as_py()) for t in batch["text"]])
                yield batch.filter(pa.array(np.clip(model.scores(values), 0, 1) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
