"""Geocoding a table of address rows against a gazetteer.

Plan shape, for any input size:

1. Partial-aggregate the input to its distinct raw address texts with their
   row counts (map-side combine collapses hot addresses before the shuffle).
2. Normalise and parse each distinct text once, then match, interpolate, fall
   back and score each distinct normal form once (``matching``).
3. Join the per-address results back to the rows on the raw text, rows of hot
   texts without a shuffle (``skew.join_with_hot_keys``).

No Python runs in this plan; every step is a built-in expression, aggregation
or equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from geoframe.functions.text import PARSED_FIELDS, normalize, with_parsed
from geoframe.operators.gazetteer import Gazetteer
from geoframe.operators.matching import candidate_score
from geoframe.operators.skew import join_with_hot_keys
from geoframe.schema import CANDIDATE_FIELDS, RESULT_FIELDS, RESULT_TYPES
from geoframe.session import materialize, shuffled

EMPTY_ADDRESS = "empty address"


def distinct_addresses(rows: DataFrame, col: str = "address") -> DataFrame:
    """``(address, rows, norm, p_*)``: each distinct raw text (NULL included).

    Holds the text's row count, its normal form and the parsed parts of the
    normal form, computed after the aggregation, i.e. once per distinct text.
    Meant to be written out (``address_dictionary``): a filter placed directly
    on these columns would be pushed below the aggregation onto raw rows.
    """
    grouped = rows.groupBy(F.col(col).alias("address")).agg(F.count(F.lit(1)).alias("rows"))
    return with_parsed(grouped.select("address", "rows", normalize(F.col("address")).alias("norm")), "norm", "p_")


def address_dictionary(rows: DataFrame, col: str = "address") -> DataFrame:
    """``distinct_addresses`` written once to the shared checkpoint folder.

    Every later branch (matching, joining results back, hot-key detection)
    reads this table instead of re-aggregating and re-parsing the input.
    """
    return materialize(distinct_addresses(rows, col), "addresses")


def parsed_norms(addresses: DataFrame) -> DataFrame:
    """Distinct non-NULL normal forms with their parsed parts (``p_*`` columns)."""
    return (
        addresses.filter(F.col("norm").isNotNull())
        .groupBy("norm")
        .agg(*[F.first("p_" + k).alias("p_" + k) for k in PARSED_FIELDS])
    )


def best_candidates(addresses: DataFrame, gaz: Gazetteer, max_edits: int = 2) -> DataFrame:
    """Scored best candidates (ties kept) of every distinct normal form in ``addresses``.

    The parsed normal forms, their street matches and the kept candidates are
    each written once to the shared checkpoint folder: each feeds several
    branches, and all three are far smaller than the address rows.
    """
    parsed = materialize(parsed_norms(addresses), "parsed")
    return materialize(candidate_score(parsed, gaz, max_edits, materialize_matches=True), "candidates")


def choose_one(candidates: DataFrame) -> DataFrame:
    """One candidate per norm: highest score, ties by (state, zip, street, segment_id), NULLs last."""
    w = Window.partitionBy("norm").orderBy(
        F.col("score").desc(),
        F.col("state").asc_nulls_last(),
        F.col("zip").asc_nulls_last(),
        F.col("street").asc_nulls_last(),
        F.col("segment_id").asc_nulls_last(),
    )
    return candidates.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def check_prefix(rows: DataFrame, prefix: str) -> None:
    """Refuse input that has a column named like a result field."""
    taken = {c.lower() for c in rows.columns}
    clash = [prefix + f for f in RESULT_FIELDS if (prefix + f).lower() in taken]
    if clash:
        raise ValueError(
            "input already has result column(s) {}; pass a prefix for the result columns".format(", ".join(clash))
        )


def _result_select(prefix: str, lat_lon_if=None):
    cols = []
    for f in RESULT_FIELDS:
        c = F.col("_r_" + f)
        if lat_lon_if is not None and f in ("lat", "lon"):
            c = F.when(lat_lon_if, c)
        cols.append(c.cast(RESULT_TYPES[f]).alias(prefix + f))
    return cols


def join_to_rows(
    rows: DataFrame, col: str, addresses: DataFrame, results: DataFrame, hot_rows: float | None = None, how: str = "inner"
) -> DataFrame:
    """Join per-text ``results`` back to the rows."""
    counts = addresses.select(F.col("address").alias(col), F.col("rows").alias("_rows"))
    return join_with_hot_keys(rows, results.withColumnRenamed("address", col), col, counts, "_rows", how, hot_rows)


def address_results(addresses: DataFrame, gaz: Gazetteer, max_edits: int = 2) -> DataFrame:
    """Per distinct raw text: one row per kept candidate, or one error row.

    Columns ``address``, ``rows`` and the result fields prefixed ``_r_``. Texts
    whose normal form found no candidate have no row.
    """
    best = best_candidates(addresses, gaz, max_edits)
    matched = addresses.filter(F.col("norm").isNotNull()).join(shuffled(best), "norm").select(
        "address", "rows", *[F.col(f).alias("_r_" + f) for f in CANDIDATE_FIELDS],
        F.lit(None).cast("string").alias("_r_error"),
    )
    errors = addresses.filter(F.col("norm").isNull()).select(
        "address", "rows", *[F.lit(None).cast(RESULT_TYPES[f]).alias("_r_" + f) for f in CANDIDATE_FIELDS],
        F.lit(EMPTY_ADDRESS).alias("_r_error"),
    )
    return matched.unionByName(errors)


def geocode(
    rows: DataFrame,
    segments: DataFrame | Gazetteer,
    col: str = "address",
    keep_unmatched: bool = False,
    prefix: str = "",
    max_edits: int = 2,
    hot_rows: float | None = None,
) -> DataFrame:
    """Geocode every row: input columns, then the twelve result fields.

    Each row is repeated once per kept candidate of its normal form. A NULL or
    empty address gives one row with error ``empty address``. An address with
    no candidate gives no row, or one row of NULL results with
    ``keep_unmatched``. Raises if the input already has a result column name
    and no ``prefix`` is given.
    """
    check_prefix(rows, prefix)
    gaz = segments if isinstance(segments, Gazetteer) else Gazetteer.build(segments)
    addresses = address_dictionary(rows, col)
    results = address_results(addresses, gaz, max_edits).drop("rows")
    if keep_unmatched:
        # texts that normalise but found no candidate (empty texts already have an error row)
        unmatched = addresses.filter(F.col("norm").isNotNull()).join(
            shuffled(results.select("address").distinct()), ["address"], "left_anti"
        )
        results = results.unionByName(
            unmatched.select("address", *[F.lit(None).cast(RESULT_TYPES[f]).alias("_r_" + f) for f in RESULT_FIELDS])
        )
    return with_results(rows, col, addresses, results, prefix, hot_rows)


def with_results(
    rows: DataFrame, col: str, addresses: DataFrame, results: DataFrame, prefix: str = "", hot_rows: float | None = None
) -> DataFrame:
    """``rows`` with the result fields of ``address_results``."""
    return join_to_rows(rows, col, addresses, results, hot_rows).select(*rows.columns, *_result_select(prefix))


def threshold_results(addresses: DataFrame, gaz: Gazetteer, min_score: float = 0.5, max_edits: int = 2) -> DataFrame:
    """Per distinct raw text: the chosen candidate and ``_status`` (exactly one row per text)."""
    best = choose_one(best_candidates(addresses, gaz, max_edits))
    joined = addresses.join(shuffled(best), "norm", "left")
    status = (
        F.when(F.col("norm").isNull(), "error")
        .when(F.col("precision").isNull(), "no_match")
        .when(F.col("score") >= F.lit(min_score), "geocoded")
        .otherwise("below_threshold")
    )
    return joined.select(
        "address",
        "rows",
        "norm",
        *[F.col(f).alias("_r_" + f) for f in CANDIDATE_FIELDS],
        F.when(F.col("norm").isNull(), F.lit(EMPTY_ADDRESS)).alias("_r_error"),
        status.alias("_status"),
        F.col("segment_id").alias("_segment_id"),
    )


def geocode_threshold(
    rows: DataFrame,
    segments: DataFrame | Gazetteer,
    min_score: float = 0.5,
    col: str = "address",
    prefix: str = "",
    max_edits: int = 2,
    hot_rows: float | None = None,
    keep_lat_lon: bool = False,
    keep_norm: bool = False,
) -> DataFrame:
    """Exactly one row per input row: the best candidate and a ``status``.

    ``status`` is ``error`` (empty address), ``no_match``, ``geocoded``
    (score >= ``min_score``) or ``below_threshold``. ``lat`` and ``lon`` are
    NULL unless geocoded (or always kept with ``keep_lat_lon``). With
    ``keep_norm`` the address's normal form is added as a last column ``norm``.
    """
    check_prefix(rows, prefix)
    gaz = segments if isinstance(segments, Gazetteer) else Gazetteer.build(segments)
    addresses = address_dictionary(rows, col)
    results = threshold_results(addresses, gaz, min_score, max_edits).drop("rows", "_segment_id")
    results = results.withColumnRenamed("norm", "_norm") if keep_norm else results.drop("norm")
    joined = join_to_rows(rows, col, addresses, results, hot_rows)
    keep = None if keep_lat_lon else (F.col("_status") == "geocoded")
    extra = [F.col("_norm").alias("norm")] if keep_norm else []
    return joined.select(
        *rows.columns, *_result_select(prefix, keep), F.col("_status").alias(prefix + "status"), *extra
    )
