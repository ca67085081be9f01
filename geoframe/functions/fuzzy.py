"""Blocking keys for edit-distance joins.

Two strings within Levenshtein distance k share a string obtainable from each by
deleting at most k characters (substitutions and deletions are deleted on one
side, insertions on the other). Exploding every string into its deletion
neighbourhood therefore turns "all pairs within distance k" into an equi-join
on the variant, which scales with the number of strings rather than with the
square of a ZIP's street count. The join only proposes pairs; the exact distance
is then computed with the built-in ``levenshtein``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONE_DELETION = (
    "IF(length({v}) = 0, array(), "
    "transform(sequence(1, length({v})), i -> concat(substr({v}, 1, i - 1), substr({v}, i + 1))))"
)


def deletion_variants(col: str, max_edits: int = 2) -> Column:
    """Distinct strings obtained from ``col`` by deleting up to ``max_edits`` characters."""
    level = "array({c})".format(c=col)
    parts = [level]
    for _ in range(max_edits):
        level = "array_distinct(flatten(transform({lvl}, v -> {one})))".format(
            lvl=level, one=_ONE_DELETION.format(v="v")
        )
        parts.append(level)
    return F.expr("array_distinct(concat({}))".format(", ".join(parts)))
