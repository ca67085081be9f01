"""The Spark geocoder against a literal single-process one, on the small and odd tables."""

from __future__ import annotations

import collections
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from geoframe.operators.gazetteer import Gazetteer
from geoframe.operators.geocode import address_dictionary, geocode, geocode_threshold, parsed_norms
from geoframe.operators.matching import street_match
from geoframe.plans import geocoding
from geoframe.session import workspace
from tests import brute_geocoder as brute
from tests.test_text import SEGMENT_SCHEMA, SEGMENTS


def _key(row, cols):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in (row[c] for c in cols))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_threshold_matches_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = [r.asDict() for r in spark.read.parquet(d + "/address_rows.parquet").collect()]
    segs = [r.asDict() for r in spark.read.parquet(d + "/street_segments.parquet").collect()]
    expected = brute.threshold(rows, brute.Gaz(segs))
    got = [r.asDict() for r in geocoding.geocode_threshold(spark, d).collect()]
    cols = list(got[0].keys())
    assert collections.Counter(_key(r, cols) for r in got) == collections.Counter(_key(r, cols) for r in expected)


def test_geocode_rows_follow_candidates(spark, small):
    rows = spark.read.parquet(small + "/address_rows.parquet")
    segs = spark.read.parquet(small + "/street_segments.parquet")
    out = geocode(rows, segs)
    kept = geocode(rows, segs, keep_unmatched=True)
    thr = geocode_threshold(rows, segs)
    n_rows = rows.count()
    assert thr.count() == n_rows
    no_match = thr.filter("status = 'no_match'").count()
    assert kept.count() == out.count() + no_match
    errors = out.filter("error is not null")
    assert errors.count() == thr.filter("status = 'error'").count()
    assert out.filter("score < 0 or score > 1").count() == 0


def test_hot_addresses_joined_apart_without_changing_results(spark, small):
    rows = spark.read.parquet(small + "/address_rows.parquet")
    segs = spark.read.parquet(small + "/street_segments.parquet")
    plain = geocode_threshold(rows, segs)
    apart = geocode_threshold(rows, segs, hot_rows=2)
    cols = plain.columns
    a = collections.Counter(_key(r.asDict(), cols) for r in plain.collect())
    b = collections.Counter(_key(r.asDict(), cols) for r in apart.collect())
    assert a == b


def test_result_does_not_depend_on_partitioning(spark, small):
    rows = spark.read.parquet(small + "/address_rows.parquet")
    segs = spark.read.parquet(small + "/street_segments.parquet")
    a = geocode(rows, segs)
    b = geocode(rows.repartition(13), segs.repartition(3))
    cols = a.columns
    assert collections.Counter(_key(r.asDict(), cols) for r in a.collect()) == collections.Counter(
        _key(r.asDict(), cols) for r in b.collect()
    )


def test_geocode_plan_has_no_python_or_cartesian(spark, small):
    rows = spark.read.parquet(small + "/address_rows.parquet")
    segs = spark.read.parquet(small + "/street_segments.parquet")
    plan = geocode(rows, segs)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_misspelt_street_names_are_not_broadcast(spark, small):
    """The names are many times as large in memory as the file of streets that they come from."""
    rows = spark.read.parquet(small + "/address_rows.parquet")
    gaz = Gazetteer.build(spark.read.parquet(small + "/street_segments.parquet"))
    plan = street_match(parsed_norms(address_dictionary(rows)), gaz)._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortMergeJoin \[zip#\d+, variant#\d+\]", plan)


def test_equal_rows_of_one_id_stay_spread(spark):
    """A third of all rows repeat one id and address; no task may get them all."""
    hot = spark.range(9_000, numPartitions=6).selectExpr("'1' AS id", "'3333 Burnet Ave Cincinnati OH 45229' AS address")
    other = spark.range(18_000, numPartitions=6).selectExpr("string(id) AS id", "concat(id, ' Burnet Ave Cincinnati OH 45229') AS address")
    out = geocode_threshold(hot.union(other), spark.createDataFrame(SEGMENTS, SEGMENT_SCHEMA))
    per_task = out.filter("id = '1' AND number = '3333'").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 9_000 and max(r["count"] for r in per_task) <= 1_500
    assert out.count() == 27_000


def test_jobs_in_threads_keep_their_tables(spark, small):
    """Each job deletes its own intermediate tables while the other still reads its own."""
    segs = spark.read.parquet(small + "/street_segments.parquet")
    rows = spark.read.parquet(small + "/address_rows.parquet").select("id", "address")

    def job(part: int) -> int:
        with workspace(spark):
            return geocode_threshold(rows.filter(F.crc32("id") % 3 == part), segs).filter("status = 'geocoded'").count()

    with ThreadPoolExecutor(3) as pool:
        together = list(pool.map(job, range(3)))
    assert together == [job(part) for part in range(3)]
