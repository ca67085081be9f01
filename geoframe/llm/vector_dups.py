"""Near-duplicate vectors through an index of ordered reference points.

A bounded sample of vectors serves as reference points (pivots), one set for each
vector length. Each vector is described by its nearest pivots and stands in the inverted list of each of them.
Two vectors are candidates when their descriptions share at least two pivots;
the pair is compared in the list of the first pivot they share, and nowhere
else, so links can be counted list by list. Long lists are cut into blocks, and
each pair of blocks is one group. Equal vectors are one node with a weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoframe.llm.ngram_join import smallest_reachable
from geoframe.operators.graph import connected_components
from geoframe.session import Workspace

NEAREST = 8  # pivots that describe a vector
SHARED = 2  # pivots that candidates share at least
BLOCK = 1024  # vectors per block of a long list
FEW = 64  # of up to so many vectors of one length all may serve as pivots
APART = 0.9  # pivots more similar than this to another one are left out


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # keeps squares in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """The sample without vectors that lie close to an earlier one: a large group of copies gets one pivot."""
    kept: list[int] = []
    for i in range(len(sample)):
        if not kept or (sample[kept] @ sample[i]).max() <= APART:
            kept.append(i)
    return sample[kept]


def _describe(pivots: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in pc.unique(batch["length"]).to_pylist():
                alike = batch.filter(pc.equal(batch["length"], length))
                for part in (alike.slice(at, 1000) for at in range(0, alike.num_rows, 1000)):
                    near = np.argsort(-(unit_rows(part["vector"]) @ pivots[length].T), axis=1, kind="stable")[:, :NEAREST]
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(near.tolist(), pa.list_(pa.int64()))], [*part.schema.names, "pivots"])

    return run


def _compare(least: float) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        rows = unit_rows(group["vector"].combine_chunks())
        pivots = np.array(group["pivots"].to_pylist())
        node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        linked = rows @ rows.T >= least
        np.fill_diagonal(linked, False)
        if group["low"][0].as_py() != group["high"][0].as_py():  # pairs inside a block belong to the group of that block alone
            linked &= block[:, None] != block[None, :]
        a, b = np.nonzero(linked)
        for at in range(0, len(a), 1 << 20):
            part = slice(at, at + (1 << 20))
            common = np.zeros(len(a[part]), np.int64)
            first = np.full(len(a[part]), np.iinfo(np.int64).max)
            for column in pivots.T:
                same = (pivots[b[part]] == column[a[part]][:, None]).any(axis=1)
                common += same
                first = np.where(same, np.minimum(first, column[a[part]]), first)
            drop = (common < min(SHARED, pivots.shape[1])) | (first != group["pivot"][0].as_py())
            linked[a[part][drop], b[part][drop]] = False
        counts = linked @ copies
        to = smallest_reachable(linked)
        some = counts > 0
        return pa.table({"node": node[some], "links": counts[some], "to": node[to[some]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of one label and length link when their cosine is ``least`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    vec_id that links lead to, the row's own included, and ``kept`` says whether
    it is the row's own. Rows link with nothing when the label is null, or the
    vector is null, empty, zero or has a null or non-finite component. Repeated rows are rows of their own. A null vec_id gives a
    null component_id and kept = false when nothing links. Other columns are
    ignored.
    """
    own = Workspace(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = F.coalesce(F.col("label").isNotNull() & finite, F.lit(False))
    named = rows.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("node"), "label", "embedding")
    nodes = own.write(
        named.filter("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("vector"), F.count("*").alias("copies")).withColumn("length", F.size("vector")),
        "vectors",
    )
    # the number of pivots grows with the square root of the number of vectors, and so do the lists
    share = F.greatest(2 * F.sqrt("n"), F.lit(float(FEW))) / F.col("n")
    chance = F.pmod(F.xxhash64("node"), F.lit(1 << 32)) / float(1 << 32)
    sample = nodes.join(nodes.groupBy("length").agg(F.count("*").alias("n")), "length").filter(chance < share)
    drawn = sample.orderBy("length", F.xxhash64("node"), "node").select("length", "vector").toArrow()
    if not drawn.num_rows:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    pivots = {
        length: choose_pivots(unit_rows(drawn.filter(pc.equal(drawn["length"], length))["vector"].combine_chunks())) for length in pc.unique(drawn["length"]).to_pylist()
    }
    described = own.write(nodes.mapInArrow(_describe(pivots), T.StructType([*nodes.schema, T.StructField("pivots", T.ArrayType(T.LongType()))])), "described")
    alike = ["label", "length", "pivot"]
    lists = described.withColumn("pivot", F.explode("pivots"))
    long = described.select("label", "length", F.explode("pivots").alias("pivot")).groupBy(alike).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = lists.join(long, alike).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    groups = paired.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = own.write(groups.groupBy(*alike, "low", "high").applyInArrow(_compare(least), "node long, links long, to long"), "links")
    own.drop(described)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(None, found.select(F.col("node").alias("src"), F.col("to").alias("dst")))
    about = nodes.select("node", "copies").join(links, "node", "left").join(reached, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    every = named.select("vec_id", "node").join(about, "node", "left")
    lowest = every.filter("component is not null").groupBy("component").agg(F.min("vec_id").alias("lowest"))
    component = F.coalesce("lowest", "vec_id")
    return every.join(lowest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept")
    )
