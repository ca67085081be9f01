"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact: every pair of documents whose shingle sets reach the
threshold ends up in one component, and no other pair links.

1. **Extended prefixes.** Shingles have one order for the whole corpus, their
   hash. A document of n shingles may miss at most ``t = n - ceil(0.8 n)`` of
   them in a partner, so two linked documents share at least k of the first
   ``t + k`` shingles of one of them. Only these prefixes are counted across the
   corpus. A document with fewer than k prefix shingles that occur elsewhere has
   no partner, which settles most documents.
2. **Rare shingles first.** Of the k shared shingles, all but the rarest may be
   given up, so each document drops its most frequent prefix shingles. A passage
   that a third of the corpus quotes is therefore never looked up.
3. **Signatures.** What remains is indexed by single shingles where they are
   rare, and by combinations of two where they are frequent.
4. **Shared enough.** Of the documents that share a signature, only those stay
   that have 80 % of their whole set in common with others. Without this,
   unrelated documents would hang together in chains that grow with the corpus.
5. **Verification.** Documents that share signatures form candidate groups.
   Their whole sets are compared in blocks of bounded size, and only links that
   join something are passed on, never all pairs of a group.

Documents with equal sets are one node throughout, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoframe.llm.keycounts import CHUNK_KEYS, chunk_id, levels_of, with_key_levels
from geoframe.llm.words import SPACED_FOLDED, hash_words, mix, odd_numbers
from geoframe.operators.graph import connected_components
from geoframe.session import Workspace

SHINGLE_WORDS = 5
PERCENT = 80  # documents link when 100 * intersection >= PERCENT * union
FREQUENT_LEVEL = 6  # shingles in 64 prefixes or more are indexed in pairs
TILE = 384  # nodes compared with each other at once
BLOCK_NODES, BLOCK_KEYS = 8192, 1 << 21  # the most nodes and shingles of a group that are one block


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of every text; empty without words."""
    factors = odd_numbers(SHINGLE_WORDS, 5)
    for block in hash_words(texts, SPACED_FOLDED):
        n, bounds = len(block.hashes), block.bounds
        end = np.repeat(bounds[1:], np.diff(bounds))
        padded = np.append(block.hashes, np.zeros(SHINGLE_WORDS, np.uint64))
        total = np.zeros(n, np.uint64)
        for k, factor in enumerate(factors):
            total += np.where(np.arange(k, n + k) < end, padded[k : n + k] * factor, np.uint64(0))
        total = mix(total)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            found = np.sort(total[a : max(b - SHINGLE_WORDS + 1, a + 1)] if b > a else total[:0])
            yield found[np.diff(found, prepend=~found[:1]) != 0]


def set_name(shingles: np.ndarray) -> int:
    """One signed 64-bit name for a set, equal for equal sets."""
    return int(mix(np.array([np.sum(mix(shingles)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def allowed_misses(n: int) -> int:
    """How many of n shingles a linked partner may lack."""
    return n - -(-n * PERCENT // 100)


def extension(n: int) -> int:
    """How many shingles linked documents share at least in the prefix of one that has n; grows with n."""
    return 1 + n // 10


def droppable(n: int) -> int:
    """How many prefix shingles a document of n may give up, whatever the size of its partner."""
    return extension(-(-n * PERCENT // 100)) - 1


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the prefixes of some thousand documents into a row, each distinct set once."""

    def row(docs: list, nodes: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{
                "chunk": chunk_id(),
                "docs": docs,
                "nodes": np.array(list(nodes), np.int64).tobytes(),
                "sizes": np.array([n for n, _ in nodes.values()], np.int64).tobytes(),
                "keys": b"".join(p.tobytes() for _, p in nodes.values()),
            }],
            schema=_CHUNK,
        )

    docs, nodes, held = [], {}, 0
    for batch in batches:
        for key, shingles in zip(batch["key"].to_pylist(), shingle_sets(batch["text"]), strict=True):
            n = len(shingles)
            node = set_name(shingles) if n else None
            docs.append({**key, "n_shingles": n, "node": node})
            if n and node not in nodes:
                nodes[node] = n, shingles[: allowed_misses(n) + extension(n)].copy()
                held += len(nodes[node][1])
            if held >= CHUNK_KEYS or len(docs) >= 50_000:
                yield row(docs, nodes)
                docs, nodes, held = [], {}, 0
    if docs:
        yield row(docs, nodes)


_DOCS = "docs array<struct<doc_id:long,text_hash:long,n_shingles:long,node:long>>"
_CHUNK = pa.schema([
    ("chunk", pa.int64()),
    ("docs", pa.list_(pa.struct([(name, pa.int64()) for name in ("doc_id", "text_hash", "n_shingles", "node")]))),
    ("nodes", pa.binary()),
    ("sizes", pa.binary()),
    ("keys", pa.binary()),
])


def node_signatures(n: int, shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Signatures of a node of n shingles from its prefix and how often each prefix shingle occurs.

    Combinations of two frequent shingles are formed inside g classes of
    shingles, which costs g shared shingles at most (one alone in each class).
    Both partners must use the same g, so it depends on the size rounded down to
    a power of two; a document that may have a partner in the next power
    signs for that one too.
    """
    shared = levels > 0
    keys, levels = shingles[shared], levels[shared]
    power = n.bit_length() - 1
    powers = [power, power + 1] if (n * 100 // PERCENT).bit_length() - 1 > power else [power]
    classes = {p: (1 << p) // 64 for p in powers}
    keep = len(keys) - (droppable(n) - max(classes.values()))
    if keep <= 0:
        return keys[:0]
    rarest = np.lexsort((keys, levels))[:keep]
    keys, frequent = keys[rarest], levels[rarest] >= FREQUENT_LEVEL
    found = []
    for p, g in classes.items():
        single = keys if g == 0 else keys[~frequent]
        found.append(mix(single + np.uint64(p)))
        if g:
            pool = np.sort(keys[frequent])
            group = pool % np.uint64(g)
            for value in np.unique(group):
                own = pool[group == value]
                a, b = np.triu_indices(len(own), 1)
                found.append(mix(own[a] * np.uint64(3) + mix(own[b]) + np.uint64(p)))
    return np.concatenate(found)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for nodes, sizes, packed, levels in zip(*(batch[c] for c in ("nodes", "sizes", "keys", "levels")), strict=True):
            keys = np.frombuffer(packed.as_buffer(), np.uint64)
            level = levels_of(keys, levels)
            at = 0
            out_keys, out_nodes = [], []
            for node, n in zip(np.frombuffer(nodes.as_buffer(), np.int64), np.frombuffer(sizes.as_buffer(), np.int64).tolist(), strict=True):
                to = at + allowed_misses(n) + extension(n)
                found = node_signatures(n, keys[at:to], level[at:to])
                out_keys.append(found)
                out_nodes.append(np.full(len(found), node))
                at = to
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(out_keys).view(np.int64)), pa.array(np.concatenate(out_nodes))], ["signature", "node"]
            )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """For every pair of sets, how many members they share."""
    m = len(sets)
    keys, owner = np.concatenate(sets), np.repeat(np.arange(m), [len(s) for s in sets])
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    held = np.diff(np.append(first, len(keys)))
    counts = np.zeros((m, m), np.float32)
    frequent = np.repeat(held >= 24, held)
    column = np.cumsum(np.diff(keys[frequent], prepend=~keys[frequent][:1]) != 0) - 1
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # in slices, to bound the matrix
        part = (column >= lo) & (column < lo + 4096)
        dense = np.zeros((m, min(4096, int(column[-1]) + 1 - lo)), np.float32)
        dense[owner[frequent][part], column[part] - lo] = 1
        counts += dense @ dense.T
    keys, owner = keys[~frequent], owner[~frequent]
    for lag in range(1, 24):  # members of few sets: pair each holder with the next ones
        same = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not len(same):
            break
        pairs = np.bincount(owner[same] * m + owner[same + lag], minlength=m * m).reshape(m, m)
        counts += pairs + pairs.T
    return counts


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest row reachable from it."""
    label = np.arange(len(linked))
    while True:
        best = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        best = np.minimum(best, best[best])
        if (best == label).all():
            return label
        label = best


def linked_labels(sets: list[np.ndarray]) -> np.ndarray:
    """For each set one number, equal for sets that links lead to.

    All are compared with the first tile. Then sets already joined lie side by
    side, and tiles that are joined as a whole need no comparison.
    """
    size = np.array([len(s) for s in sets])
    label = np.arange(len(sets))

    def compare(rows: np.ndarray, others: np.ndarray) -> None:
        own = np.union1d(rows, others)
        if (label[own] == label[own[0]]).all():
            return
        common = common_counts([sets[i] for i in own]).astype(np.int64)
        linked = 100 * common >= PERCENT * (size[own][:, None] + size[own][None, :] - common)
        np.fill_diagonal(linked, False)
        for i, to in zip(own, own[smallest_reachable(linked)], strict=True):
            if label[i] != label[to]:
                label[label == max(label[i], label[to])] = min(label[i], label[to])

    def tiles(order: np.ndarray) -> list[np.ndarray]:
        return [order[i : i + TILE] for i in range(0, len(order), TILE)]

    first, *rest = tiles(np.arange(len(sets)))
    for tile in rest or [first]:
        compare(first, tile)
    if len(rest) > 1:
        left = tiles(np.argsort(label, kind="stable"))
        for i, tile in enumerate(left):
            for other in left[i:]:
                compare(tile, other)
    return label


def _links(group: pa.Table) -> pa.Table:
    """Compare all sets of a group; one link from each node to the first of those it is joined with."""
    nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
    to = linked_labels([np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"].take(first)])
    found = to != np.arange(len(to))
    return pa.table({"src": nodes[found], "dst": nodes[to[found]]})


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole shingle sets of ``text, node``, those of many nodes packed into a row."""

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"chunk": chunk_id(), "nodes": np.array(nodes, np.int64).tobytes(), "sizes": np.array(list(map(len, sets)), np.int64).tobytes(), "keys": np.concatenate(sets).tobytes()}]
        )

    nodes, sets, held = [], [], 0
    for batch in batches:
        for node, shingles in zip(batch["node"].to_pylist(), shingle_sets(batch["text"]), strict=True):
            nodes.append(node)
            sets.append(shingles.copy())
            held += len(shingles)
            if held >= CHUNK_KEYS:
                yield row()
                nodes, sets, held = [], [], 0
    if nodes:
        yield row()


def _shared_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets that have as many shingles in common with all others together as a link takes."""
    for batch in batches:
        for nodes, sizes, packed, levels in zip(*(batch[c] for c in ("nodes", "sizes", "keys", "levels")), strict=True):
            keys = np.frombuffer(packed.as_buffer(), np.uint64)
            nodes, sizes = (np.frombuffer(x.as_buffer(), np.int64) for x in (nodes, sizes))
            ends = np.cumsum(sizes)
            shared = np.add.reduceat((levels_of(keys, levels) > 0).astype(np.int64), ends - sizes)
            kept = np.flatnonzero(100 * shared >= PERCENT * sizes)
            sets = pa.array([keys[ends[i] - sizes[i] : ends[i]].tobytes() for i in kept], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(nodes[kept]), sets, pa.array(sizes[kept])], ["node", "shingles", "size"])


def document_key() -> Column:
    """What tells documents apart: rows with one doc_id may hold several texts, and rows may lack a doc_id."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def smallest_key() -> Column:
    """Aggregates keys to the one with the smallest doc_id; those without one come last."""
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    return F.struct(least["doc_id"].alias("doc_id"), least["text_hash"].alias("text_hash"))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included. A text without words, or null, has no shingles and links with
    nothing. Repeated rows give repeated result rows. Null doc_ids are kept; a
    component in which every doc_id is null has a null component_id. Other
    columns are ignored.
    """
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, that with the smallest doc_id, and one of each document without words.

    Rows without a doc_id stay only if no row of their component has one, and
    then one of them. Columns may have any name.
    """
    groups = near_duplicate_groups(docs)
    alone = F.when(F.col("component").isNull(), F.struct("doc_id", "text_hash"))
    kept = groups.groupBy("component", alone.alias("alone")).agg(smallest_key().alias("key")).select("key")
    rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """As ``near_duplicate_components``, with ``text_hash`` and the number ``component``, which is null without words."""
    spark = docs.sparkSession
    own = Workspace(spark)
    docs = docs.select(document_key().alias("key"), "text")
    chunks = own.write(
        docs.mapInArrow(_chunks, "chunk long, {}, nodes binary, sizes binary, keys binary".format(_DOCS)), "prefixes"
    )
    rows = chunks.select(F.explode("docs").alias("d")).select("d.*")
    signed = with_key_levels(chunks.drop("docs")).select("nodes", "sizes", "keys", "levels")
    signatures = own.write(signed.mapInArrow(_signatures, "signature long, node long").distinct(), "signatures")

    texts = rows.filter("node is not null").groupBy("node").agg(smallest_key().alias("key"))
    wanted = _to_heads(signatures).select(F.explode(F.array("src", "dst")).alias("node")).distinct().join(texts, "node")
    whole = own.write(
        docs.join(wanted, "key").dropDuplicates(["key"]).select("text", "node").mapInArrow(
            _whole_sets, "chunk long, nodes binary, sizes binary, keys binary"
        ),
        "whole_sets",
    )
    sets = own.write(with_key_levels(whole).select("nodes", "sizes", "keys", "levels").mapInArrow(_shared_enough, "node long, shingles binary, size long"), "sets")
    own.drop(whole)
    near = _to_heads(signatures.join(sets.select("node"), "node", "left_semi"))
    groups = connected_components(None, near).withColumnRenamed("component", "candidates")
    own.drop(signatures)
    links = own.write(_compare(sets.join(groups, "node")), "links")
    own.drop(sets)
    reached = connected_components(None, links)

    named = rows.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(lowest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component"
    )


def _to_heads(signatures: DataFrame) -> DataFrame:
    """Nodes that share a signature, as links to the smallest of them: one row per entry, not per pair."""
    heads = signatures.groupBy("signature").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    return signatures.join(heads, "signature").filter("node <> head").select(F.col("node").alias("src"), F.col("head").alias("dst")).distinct()


def _compare(sets: DataFrame) -> DataFrame:
    """Links among the sets of each candidate group.

    Small groups share a task's block by a hash of their name. A group too large
    for one block is cut into several; each pair of blocks is a task for every
    size class, so no task holds more than two blocks.
    """
    counts = sets.groupBy("candidates").agg(F.count("*").alias("n"), F.sum("size").alias("keys"))
    n_blocks = F.ceil(F.greatest(F.col("n") / BLOCK_NODES, F.col("keys") / BLOCK_KEYS))
    total = counts.agg(F.sum("n")).first()[0] or 1
    packs = -(-total // TILE)
    large = counts.select("candidates", n_blocks.alias("n_blocks")).filter("n_blocks > 1")
    placed = sets.join(large, "candidates", "left")
    small = placed.filter("n_blocks is null").select(
        F.pmod(F.xxhash64("candidates"), F.lit(packs)).alias("a"), F.lit(-1).cast("long").alias("b"), F.lit(0).cast("long").alias("c"), "node", "shingles"
    )
    # size classes a quarter apart, so that partners are in the same class or the next one
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / PERCENT)) + 1e-9)
    blocks = placed.filter("n_blocks is not null").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks")).withColumn("band", band)
    paired = blocks.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    pairs = paired.select(
        "candidates",
        F.struct(F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y")).alias("pair"),
        F.explode(F.array("band", F.col("band") + 1)).alias("band"),
        "node",
        "shingles",
    ).select(
        F.col("candidates").alias("a"), F.xxhash64("pair").alias("b"), F.col("band").cast("long").alias("c"), "node", "shingles"
    )
    return small.unionByName(pairs).groupBy("a", "b", "c").applyInArrow(_links, "src long, dst long")
