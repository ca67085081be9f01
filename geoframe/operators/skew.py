"""Joining a large row table to a per-key result table when some keys are hot.

One address can recur in a third of all rows. A shuffle join would send all of
them to one task, and salts taken from the rows would not help where the rows
are equal. So rows of hot keys don't move: they are joined where they are read,
with the results of the hot keys alone. All other rows go through a shuffle
join. A key is hot when it holds more than one shuffle partition's even share
of the rows; there are therefore fewer hot keys than shuffle partitions,
whatever the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoframe.session import materialize, shuffled


def hot_keys(counts: DataFrame, key: str, count_col: str, hot_rows: float | None = None) -> DataFrame | None:
    """Keys with more than ``hot_rows`` rows as a column ``_hot``, or None if there are none.

    ``hot_rows`` defaults to the rows a shuffle partition would get if all were
    dealt evenly.
    """
    total, most = counts.agg(F.sum(count_col), F.max(count_col)).first()
    if hot_rows is None:
        hot_rows = max(1.0, (total or 0) / int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if (most or 0) <= hot_rows:
        return None
    return counts.filter(F.col(count_col) > hot_rows).select(F.col(key).alias("_hot"))


def join_with_hot_keys(
    rows: DataFrame, results: DataFrame, key: str, counts: DataFrame, count_col: str, how: str = "inner", hot_rows: float | None = None
) -> DataFrame:
    """``rows`` joined to ``results`` on ``key`` (NULL matching NULL), rows of hot keys without a shuffle.

    ``counts`` holds ``key`` and its exact row count ``count_col``; it is read
    several times, so pass a written table. ``how`` is ``inner`` or ``left``.
    The output has the columns of ``rows`` followed by those of ``results``
    except ``key``.
    """
    added = [c for c in results.columns if c != key]

    def join(part: DataFrame, found: DataFrame) -> DataFrame:
        found = found.withColumnRenamed(key, "_rkey")
        joined = part.join(found, part[key].eqNullSafe(found["_rkey"]), how)
        return joined.select(*[part["`{}`".format(c)] for c in part.columns], *[found[c] for c in added])

    hot = hot_keys(counts, key, count_col, hot_rows)
    if hot is None:
        return join(rows, shuffled(results))
    hot = F.broadcast(hot)
    # written, so that Spark sees its size and broadcasts it only if it is small
    hot_results = materialize(results.join(hot, results[key].eqNullSafe(hot["_hot"]), "left_semi"), "hot_results")
    is_hot = rows[key].eqNullSafe(hot["_hot"])
    return join(rows.join(hot, is_hot, "left_semi"), hot_results).unionAll(join(rows.join(hot, is_hot, "left_anti"), shuffled(results)))
