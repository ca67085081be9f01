"""Geocoding queries over a data folder holding ``address_rows`` and ``street_segments``.

Each function takes a session and the folder and returns a lazy DataFrame
(the address dictionary and prepared gazetteer are written once to the shared
checkpoint folder while the plan is built).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoframe.functions.text import PARSED_FIELDS, normalize, with_parsed
from geoframe.operators import geocode as gc
from geoframe.operators import matching
from geoframe.operators.gazetteer import Gazetteer
from geoframe.operators.records import latest_address_per_id as latest_rows
from geoframe.plans.tables import table
from geoframe.session import materialize


def _inputs(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, "address_rows"), Gazetteer.build(table(spark, data_dir, "street_segments"))


def address_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address row with its canonical normal form."""
    rows = table(spark, data_dir, "address_rows")
    return rows.select("id", "address", normalize(F.col("address")).alias("norm"))


def address_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address row split into prenum, number, street, city, state and zip."""
    rows = table(spark, data_dir, "address_rows")
    normed = rows.select("id", "address", normalize(F.col("address")).alias("norm"))
    parsed = with_parsed(normed, "norm", "")
    return parsed.select(
        "id", "address", *PARSED_FIELDS, F.when(F.col("norm").isNull(), F.lit(gc.EMPTY_ADDRESS)).alias("error")
    )


def _parsed(spark: SparkSession, data_dir: str):
    rows, gaz = _inputs(spark, data_dir)
    addresses = gc.address_dictionary(rows)
    return addresses, materialize(gc.parsed_norms(addresses), "parsed"), gaz


def street_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest street names of each distinct parsed address in its locality."""
    _, parsed, gaz = _parsed(spark, data_dir)
    return matching.street_match(parsed, gaz).select("norm", "zip", "street_norm", "edits")


def range_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-matched addresses placed on their segment, or at the street centre."""
    _, parsed, gaz = _parsed(spark, data_dir)
    m = materialize(matching.street_match(parsed, gaz), "matches")
    return matching.range_interpolate(parsed, m, gaz).select(
        "norm", "segment_id", "street", "zip", "city", "state", "fips_county", "lat", "lon", "prenum", "number",
        "precision",
    )


def area_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP-centre or city-centre candidates for addresses without a street match."""
    _, parsed, gaz = _parsed(spark, data_dir)
    m = materialize(matching.street_match(parsed, gaz), "matches")
    return matching.area_fallback(parsed, m, gaz).select(
        "norm", "street", "zip", "city", "state", "fips_county", "lat", "lon", "prenum", "number", "precision"
    )


def candidate_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-scoring candidates of every distinct address, ties included."""
    _, parsed, gaz = _parsed(spark, data_dir)
    return matching.candidate_score(parsed, gaz, materialize_matches=True)


def geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address row paired with each best candidate of its address; error rows kept."""
    rows, gaz = _inputs(spark, data_dir)
    return gc.geocode(rows, gaz)


def geocode_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``geocode``, plus one empty row for each row whose address found no candidate."""
    rows, gaz = _inputs(spark, data_dir)
    return gc.geocode(rows, gaz, keep_unmatched=True)


def geocode_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one best candidate and a status (min score 0.5) per address row."""
    rows, gaz = _inputs(spark, data_dir)
    return gc.geocode_threshold(rows, gaz, 0.5)


def latest_address_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent submitted row of each record id."""
    return latest_rows(table(spark, data_dir, "address_rows"))


def geocode_latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One thresholded geocode per record id, of its most recent address."""
    rows, gaz = _inputs(spark, data_dir)
    return gc.geocode_threshold(latest_rows(rows), gaz, 0.5)
