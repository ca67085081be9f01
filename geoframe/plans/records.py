"""Record-level and profiling queries over a data folder holding ``address_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoframe.operators import profiling, records
from geoframe.operators.geocode import address_dictionary
from geoframe.plans.tables import table


def address_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current address of each record after the change feed (updates, inserts, deletes)."""
    return records.apply_changes(table(spark, data_dir, "address_rows"), table(spark, data_dir, "address_changes"))


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids submitted with at least two different normalised addresses."""
    return records.conflicting_ids(table(spark, data_dir, "address_rows"))


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows submitted more than once with every column equal."""
    return records.duplicate_submissions(table(spark, data_dir, "address_rows"))


def address_quality_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site counts of blank, number-less, ZIP-less, PO box, unit and overlong addresses."""
    rows = table(spark, data_dir, "address_rows")
    return profiling.address_quality_by_site(address_dictionary(rows), rows)


def address_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each normalised address recurs across rows, records, sites and spellings."""
    return profiling.address_repeat_counts(table(spark, data_dir, "address_rows"))


def shared_address_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised addresses shared by at least 20 records, with their busiest site."""
    return profiling.shared_address_hotspots(table(spark, data_dir, "address_rows"), table(spark, data_dir, "sites"))


def approx_distinct_addresses_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: row count and a sketch estimate of distinct normalised addresses."""
    return profiling.approx_distinct_addresses_by_site(table(spark, data_dir, "address_rows"))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised addresses holding a large share of all rows (the hot join keys)."""
    return profiling.frequent_norms(table(spark, data_dir, "address_rows"))


# SQL stating the expected result (DuckDB dialect), over the tables registered as views under their names.

DUPLICATE_SUBMISSIONS_SQL = """
SELECT id, address, site_id, submitted_at, loaded_at, count(*) AS copies
FROM address_rows
GROUP BY ALL
HAVING count(*) >= 2
"""

LATEST_ADDRESS_PER_ID_SQL = """
SELECT id, address, site_id, submitted_at, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY submitted_at DESC, loaded_at DESC, address ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM address_rows)
)
WHERE rn = 1
"""

ADDRESS_CHANGE_APPLY_SQL = """
WITH events AS (
  SELECT id, address, submitted_at AS t, 0 AS kind, CAST(NULL AS BIGINT) AS change_id, loaded_at, 'S' AS op
  FROM address_rows
  UNION ALL
  SELECT id, address, changed_at, 1, change_id, loaded_at, upper(trim(op))
  FROM (SELECT DISTINCT * FROM address_changes)
  WHERE upper(trim(op)) IN ('U', 'D')
)
SELECT id, address, t AS updated_at, CASE WHEN op = 'S' THEN 'submission' ELSE 'change' END AS source
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY t DESC, kind DESC, change_id DESC NULLS LAST, loaded_at DESC, address ASC NULLS LAST
  ) AS rn
  FROM events
)
WHERE rn = 1 AND op <> 'D'
"""

SITE_DAILY_COUNTS_SQL = """
SELECT site_id, CAST(submitted_at AS DATE) AS day,
       count(*) FILTER (WHERE NOT late) AS rows, count(*) FILTER (WHERE late) AS late
FROM (SELECT *, loaded_at > submitted_at + INTERVAL 7 DAY AS late FROM address_rows)
GROUP BY 1, 2
"""
