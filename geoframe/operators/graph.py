"""Connected components of a graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts with its own id
as label; each round a node takes the smallest label among itself and its
neighbours, then jumps to its label's label. Labels only decrease and stay
inside the component, so the loop ends with every node labelled by the
smallest id of its component, after a number of rounds that grows with the
logarithm of the component diameter rather than the diameter itself.

Each round is a few joins and one aggregation; the labels are written to the
shared checkpoint folder between rounds, so lineage stays one round long and a
lost executor only repeats the current round. A node or label with very many
rows is only ever on the repeated side of a join with a unique side, which
adaptive execution splits. The driver loop runs over rounds, not over data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoframe.session import Workspace


def connected_components(nodes: DataFrame | None, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node; ``component`` is the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` (any
    direction, self-loops and repeats allowed) between nodes of ``nodes``.
    Without ``nodes``, the nodes are those that the edges name.
    """
    own = Workspace(edges.sparkSession)
    both = edges.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    adj = own.write(both.select("e.src", "e.dst").distinct(), "edges")
    ids = adj.select(F.col("src").alias("node")) if nodes is None else nodes.select("node")
    first = adj.groupBy("src").agg(F.min("dst").alias("nl"))
    start = ids.distinct().join(first, F.col("node") == F.col("src"), "left")
    labels = own.write(start.select("node", F.least("node", F.coalesce("nl", "node")).alias("label")), "labels")
    while True:
        nbr = (
            adj.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy("src")
            .agg(F.min("nl").alias("nl"))
        )
        hop = labels.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        step = (
            labels.join(nbr, labels["node"] == nbr["src"], "left")
            .join(hop, F.col("label") == F.col("_n"), "left")
            .select("node", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label"), F.coalesce("_l", "label")).alias("label"))
        )
        # labels only decrease, so a round changed something exactly when some label fell
        new = own.write(step.select("node", "label", (F.col("label") < F.col("old")).alias("changed")), "labels")
        own.drop(labels)
        labels = new
        if new.filter("changed").isEmpty():
            own.drop(adj)
            return labels.select("node", F.col("label").alias("component"))


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
