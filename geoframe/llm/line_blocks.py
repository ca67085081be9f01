"""Removal of blocks of lines that an earlier document has in the same order.

Documents that overlap are found through runs of lines: the shortest ones that
reach ``min_words`` words, from each line on and up to each line. For each run that a
document shares with others, it takes the earliest document that has it. Every
line of a shared block is in such a run, and there are at most two pairs per
line, also where thousands of documents share one. Each pair is aligned with
patience diff on line hashes, and the aligned blocks go from the later document.

Lines too short for such a run are judged by how many texts have them: the fewer
words, the more texts it takes to tell boilerplate from chance. They are counted
and need no alignment.

The earliest document with a line always keeps it.

Copies of a whole text are one document here; only the earliest copy is aligned
and keeps its lines.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoframe.session import Workspace

MIN_WORDS = 20  # a shorter block recurs by chance, unless many texts have its lines
# words of a line times texts that have it, from which on it is boilerplate: as many as the shortest block has in two texts
MIN_SPREAD = 2 * MIN_WORDS


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of pairs (ascending in the first number) that also ascends in the second."""
    ends: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(ends, b)
        before.append(at[k - 1] if k else -1)
        ends[k:], at[k:] = ([b], [i]) if k == len(ends) else ([b, *ends[k + 1 :]], [i, *at[k + 1 :]])
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def aligned_blocks(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Ranges of lines of ``later`` that patience diff aligns with lines of ``earlier``."""
    matched: list[tuple[int, int]] = []
    open_ = [(0, len(later), 0, len(earlier))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        counts, others = Counter(later[a:a_end]), Counter(earlier[b:b_end])
        place = {line: i for i, line in enumerate(earlier[b:b_end], b) if others[line] == 1}
        anchors = _rising([(i, place[line]) for i, line in enumerate(later[a:a_end], a) if counts[line] == 1 and line in place])
        if not anchors:
            continue
        open_.append((a, anchors[0][0], b, anchors[0][1]))
        for (i, j), (k, m) in zip(anchors, [*anchors[1:], (a_end, b_end)], strict=True):
            open_.append((i, k, j, m))  # begins with the anchor itself
    blocks: list[tuple[int, int]] = []
    last = (-2, -2)
    for i, j in sorted(matched):
        if (i, j) == (last[0] + 1, last[1] + 1):
            blocks[-1] = (blocks[-1][0], i + 1)
        else:
            blocks.append((i, i + 1))
        last = (i, j)
    return blocks


def shortest_runs(lines: list[int], words: list[int], shared: set[int], min_words: int = MIN_WORDS) -> set[int]:
    """Digests of the shortest runs of shared lines with ``min_words`` words, from each line on and up to each line."""
    runs: set[tuple[int, int]] = set()
    start = 0
    while start < len(lines):
        end = start
        while end < len(lines) and (words[end] == 0 or lines[end] in shared):
            end += 1
        full = [i for i in range(start, end) if words[i]]
        last = size = 0
        for i in full:
            while last < len(full) and size < min_words:
                size += words[full[last]]
                last += 1
            if size < min_words:
                break
            runs.add((i, full[last - 1] + 1))
            size -= words[i]
        first = size = 0
        for i in full:
            size += words[i]
            while size - words[full[first]] >= min_words:
                size -= words[full[first]]
                first += 1
            if size >= min_words:
                runs.add((full[first], i + 1))
        start = end + 1
    data = array("q", lines).tobytes()
    return {int.from_bytes(blake2b(data[8 * a : 8 * b], digest_size=8).digest(), "little", signed=True) for a, b in runs}


def _runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(at, 200) for at in range(0, batch.num_rows, 200)):
            columns = (part[c] for c in ("lines", "words", "shared"))
            found = [list(shortest_runs(a.as_py(), b.as_py(), set(c.as_py()), min_words)) for a, b, c in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([part["node"], part["doc"], pa.array(found, pa.list_(pa.int64()))], ["node", "doc", "runs"])


def _align(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    for batch in batches:
        for part in (batch.slice(at, 200) for at in range(0, batch.num_rows, 200)):
            found = []
            for later, words, earlier in zip(*(part[c] for c in ("lines", "words", "earlier")), strict=True):
                count = words.as_py()
                blocks = aligned_blocks(later.as_py(), earlier.as_py())
                found.append([{"first": a, "last": b} for a, b in blocks if sum(count[a:b]) >= min_words])
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(found, kind)], ["node", "blocks"])


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def remove_shared_blocks(docs: DataFrame, min_words: int = MIN_WORDS, min_spread: int | None = MIN_SPREAD) -> DataFrame:
    """``docs`` with their columns, and in ``text`` only the lines that stay, then ``_n_lines`` and ``_n_removed``.

    "Earlier" means a smaller doc_id; rows without one come last. Lines are
    compared without outer white space. Of blocks under ``min_words`` words only
    the lines go whose words times the texts that have them reach ``min_spread``
    (None: no such line); lines without letters and digits stay there. With
    ``min_words=1, min_spread=None`` every aligned block goes, however short.
    Rows with the same doc_id and text are one document and all keep what it
    keeps. A null text stays null.
    """
    own = Workspace(docs.sparkSession)
    line = F.transform(_lines(F.col("text")), lambda x: F.xxhash64(F.trim(x)))
    words = F.transform(_lines(F.col("text")), lambda x: F.when(F.trim(x) == "", 0).otherwise(F.size(F.split(F.trim(x), "[ \t]+"))))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    nodes = own.write(
        docs.select(order.alias("doc"), line.alias("lines"), words.alias("words"))
        .withColumn("node", F.xxhash64("lines"))
        .groupBy("node")
        .agg(F.min("doc").alias("doc"), F.first("lines").alias("lines"), F.first("words").alias("words")),
        "lines",
    )
    entries = nodes.select("node", "doc", F.explode(F.array_distinct(F.arrays_zip("lines", "words"))).alias("at")).filter("at.words > 0")
    entries = entries.select("node", "doc", F.col("at.lines").alias("line"), F.col("at.words").alias("size"))
    repeated = entries.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct("doc", "node"))["node"].alias("head")).filter("n > 1")
    common, first = F.lit(False) if min_spread is None else F.col("n") * F.col("size") >= min_spread, F.col("node") == F.col("head")
    lists = {"shared": F.lit(True), "common": common & ~first, "common_first": common & first}
    shared = own.write(entries.join(repeated, "line").groupBy("node").agg(*(F.collect_list(F.when(x, F.col("line"))).alias(name) for name, x in lists.items())), "shared")
    found = nodes.join(shared, "node").select("node", "doc", "lines", "words", "shared").mapInArrow(partial(_runs, min_words=min_words), "node long, doc long, runs array<long>")
    runs = own.write(found.select("node", "doc", F.explode("runs").alias("run")), "runs")
    heads = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc", "node")).alias("head")).filter("n > 1")
    pairs = runs.join(heads, "run").filter(F.col("node") != F.col("head.node")).select("node", F.col("head.node").alias("with")).distinct()
    earlier = nodes.select(F.col("node").alias("with"), F.col("lines").alias("earlier"))
    aligned = pairs.join(earlier, "with").join(nodes.select("node", "lines", "words"), "node")
    blocks = aligned.mapInArrow(partial(_align, min_words=min_words), "node long, blocks array<struct<first:long,last:long>>").filter(F.size("blocks") > 0)
    removed = blocks.groupBy("node").agg(F.flatten(F.collect_set("blocks")).alias("blocks"))  # at most two entries per line
    plan = own.write(nodes.select("node", "doc", F.aggregate("words", F.lit(0), lambda a, b: a + b).alias("size")).join(removed, "node", "left").join(shared.drop("shared"), "node", "left"), "blocks")

    # the rows travel as one column, so theirs may have any name
    rows = docs.select(F.struct("*").alias("row"), order.alias("own"), F.xxhash64(line).alias("node")).join(plan, "node")
    later = F.col("own") > F.col("doc")
    lines = _lines(F.col("row.text"))
    common = F.when(later, F.concat("common", "common_first")).otherwise(F.col("common"))
    in_block = lambda i: F.coalesce(F.exists("blocks", lambda b: (i >= b["first"]) & (i < b["last"])), F.lit(False))
    is_common = lambda x: F.array_contains("common", F.xxhash64(F.trim(x))) & x.rlike(r"[\p{L}\p{N}]")
    rows = rows.withColumn("common", F.coalesce(common, F.array().cast("array<long>")))
    stays = F.when(later & (F.col("size") >= min_words), F.array().cast("array<string>")).when(
        F.col("blocks").isNotNull() | (F.size("common") > 0),
        F.filter(lines, lambda x, i: ~in_block(i) & ~is_common(x)),
    ).otherwise(lines)
    result = rows.select("row", lines.alias("lines"), stays.alias("stays"))
    text = F.when(F.col("row.text").isNotNull(), F.array_join("stays", "\n"))
    return result.select(
        *(text.alias(c) if c == "text" else F.col("row.`{}`".format(c)).alias(c) for c in docs.columns),
        F.size("lines").cast("long").alias("_n_lines"),
        (F.size("lines") - F.size("stays")).cast("long").alias("_n_removed"),
    )
