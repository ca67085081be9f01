"""One location per address row from two sources: an outside lookup's points and this library's geocode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoframe.operators import geocode as gc
from geoframe.operators.gazetteer import Gazetteer
from geoframe.operators.replies import typed_points
from geoframe.session import materialize, shuffled

LOCATION_FIELDS = ("zip", "lat", "lon", "fips_county", "score")


def lookup_points(replies: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Per address text, the outside lookup's best point with at least ``min_score``: ``address`` and location fields.

    The highest score wins, then the latest reply, the largest request and the earliest candidate.
    """
    good = typed_points(replies).filter(F.col("address").isNotNull() & (F.col("score") >= min_score))
    order = F.struct("score", "returned_at", "request_id", -F.col("pos"))
    return good.groupBy("address").agg(F.max_by(F.struct(*LOCATION_FIELDS), order).alias("p")).select("address", "p.*")


def best_locations(rows: DataFrame, replies: DataFrame, gaz: Gazetteer, min_score: float = 0.5) -> DataFrame:
    """Every row with ``zip, lat, lon, fips_county, score`` and their ``source``: lookup, engine or none.

    Only addresses without a good outside point are geocoded.
    """
    addresses = gc.address_dictionary(rows)
    theirs = materialize(lookup_points(replies, min_score), "lookup_points")
    rest = materialize(addresses.join(shuffled(theirs), "address", "left_anti"), "without_point")
    ours = gc.threshold_results(rest, gaz, min_score)
    geocoded = F.col("_status") == "geocoded"
    located = theirs.select("address", *LOCATION_FIELDS, F.lit("lookup").alias("source")).unionByName(
        ours.select(
            "address", *[F.when(geocoded, F.col("_r_" + f)).alias(f) for f in LOCATION_FIELDS],
            F.when(geocoded, "engine").otherwise("none").alias("source"),
        )
    )
    renamed = located.select("address", *[F.col(c).alias("_r_" + c) for c in located.columns[1:]])
    joined = gc.join_to_rows(rows, "address", addresses, renamed)
    return joined.select(*rows.columns, *[F.col("_r_" + c).alias(c) for c in located.columns[1:]])
