"""Reports over geocoded address rows, and checks of the geocoder's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoframe.operators import geocode as gc
from geoframe.operators import backlog, profiling, records, reports
from geoframe.operators import gazetteer as gz
from geoframe.operators.gazetteer import Gazetteer
from geoframe.plans.tables import table


def _thresholded(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    rows = table(spark, data_dir, "address_rows")
    gaz = Gazetteer.build(table(spark, data_dir, "street_segments"))
    return gc.geocode_threshold(rows, gaz, 0.5, **kw)


def geocode_status_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per site and status (geocoded, below_threshold, no_match, error) with shares."""
    rows = table(spark, data_dir, "address_rows")
    gaz = Gazetteer.build(table(spark, data_dir, "street_segments"))
    addresses = gc.address_dictionary(rows)
    statuses = gc.threshold_results(addresses, gaz, 0.5)
    return reports.status_counts_by_site(rows, statuses, table(spark, data_dir, "sites"))


def geocode_precision_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded rows per state and precision: rows, distinct records, mean score."""
    return reports.precision_by_state(_thresholded(spark, data_dir))


def county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded rows and records per county, with the county's name."""
    return reports.county_counts(_thresholded(spark, data_dir), table(spark, data_dir, "counties"))


def geocode_by_county_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by geocoding status per county, per state and overall, for hand-off at several levels."""
    return reports.county_rollup(_thresholded(spark, data_dir))


def lookup_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long submitted addresses waited for the outside lookup, per site and day."""
    return backlog.reply_latency(table(spark, data_dir, "address_rows"), table(spark, data_dir, "lookup_results"))


def lookup_pending_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that the outside lookup has yet to answer."""
    return backlog.pending_addresses(table(spark, data_dir, "address_rows"), table(spark, data_dir, "lookup_results"))


def county_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded rows and records per county and month of submission."""
    return reports.county_monthly_counts(_thresholded(spark, data_dir))


def unmatched_addresses_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent normalised addresses that found no match."""
    return reports.unmatched_top(_thresholded(spark, data_dir, keep_norm=True), 100)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of match score per site."""
    return profiling.score_quantiles(_thresholded(spark, data_dir))


def match_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's geocoded share estimated from a 10% Bernoulli sample of its rows."""
    rows = profiling.sample_rows(table(spark, data_dir, "address_rows"), 0.1)
    gaz = Gazetteer.build(table(spark, data_dir, "street_segments"))
    return profiling.match_rate_from_sample(gc.geocode_threshold(rows, gaz, 0.5))


def _candidates(spark: SparkSession, data_dir: str):
    rows = table(spark, data_dir, "address_rows")
    gaz = Gazetteer.build(table(spark, data_dir, "street_segments"))
    addresses = gc.address_dictionary(rows)
    return addresses, gaz, gc.best_candidates(addresses, gaz)


def ambiguous_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised addresses whose best geocode is a tie between several candidates."""
    addresses, _, cands = _candidates(spark, data_dir)
    return reports.ambiguous(cands, addresses)


def point_on_segment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every interpolated point lies on the segment it was placed on."""
    _, gaz, cands = _candidates(spark, data_dir)
    return reports.point_on_segment(cands, gaz)


def state_zip_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose written state is not a state of their written ZIP."""
    rows = table(spark, data_dir, "address_rows")
    gaz = Gazetteer.build(table(spark, data_dir, "street_segments"))
    return reports.state_zip_mismatch(gc.address_dictionary(rows), gaz)


def gazetteer_update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose thresholded geocode changes when only valid segments are kept."""
    rows = table(spark, data_dir, "address_rows")
    segs = table(spark, data_dir, "street_segments")
    clean, _ = gz.split_valid(segs, gz.validate(segs, table(spark, data_dir, "counties")))
    addresses = gc.address_dictionary(rows)
    old = reports.norm_choices(addresses, Gazetteer.build(segs))
    new = reports.norm_choices(addresses, Gazetteer.build(clean))
    return reports.update_diff(old, new)


def lookup_vs_geocode_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and ZIP agreement between the outside lookup's best point and ours."""
    replies = table(spark, data_dir, "lookup_results")
    gaz = Gazetteer.build(table(spark, data_dir, "street_segments"))
    texts = replies.select("address").filter(F.col("address").isNotNull())
    addresses = gc.address_dictionary(texts)
    ours = gc.threshold_results(addresses, gaz).select(
        "address", F.col("_r_lat").alias("lat"), F.col("_r_lon").alias("lon"), F.col("_r_zip").alias("zip")
    )
    return reports.agreement(reports.their_best_points(replies), ours)


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids grouped through shared (non-institutional) addresses."""
    return records.shared_address_groups(table(spark, data_dir, "address_rows"))
