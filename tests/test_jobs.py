"""Jobs that keep state between runs, and what they leave behind."""

from __future__ import annotations

import collections
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from geoframe.operators import geocode as gc
from geoframe.plans import jobs
from geoframe.session import checkpoint_dir

# One made-up street and submissions of an address on it.
SEGMENT = [(1, "Oak St", "01001", "Sampleton", "MA", "09999", None, 1, 99, 42.0, -72.0, 42.1, -72.1)]
SEGMENT_SCHEMA = (
    "segment_id long, street string, zip string, city string, state string, fips_county string, prenum string, "
    "from_number int, to_number int, from_lat double, from_lon double, to_lat double, to_lon double"
)


@pytest.fixture(scope="module")
def segments(spark):
    return spark.createDataFrame(SEGMENT, SEGMENT_SCHEMA)


def _rows(spark, days):
    made = [(str(d), "{} Oak St Sampleton MA 01001".format(2 * d + 1), datetime(2026, 1, d, tzinfo=timezone.utc)) for d in days]
    return spark.createDataFrame(made, "id string, address string, loaded_at timestamp")


def _intermediate(spark):
    root = checkpoint_dir(spark).removeprefix("file:")
    return {n for n in os.listdir(root) if n.startswith("geoframe-")}


def test_incremental_runs_and_a_stopped_one(spark, segments, tmp_dir):
    results, state = os.path.join(tmp_dir, "results"), os.path.join(tmp_dir, "state")
    before = _intermediate(spark)
    assert jobs.incremental_geocode(spark, _rows(spark, [1, 2]), segments, results, state) == 2
    assert jobs.incremental_geocode(spark, _rows(spark, [1, 2]), segments, results, state) == 0
    assert _intermediate(spark) == before
    # stopped after writing results and before storing the mark: the next run does the same rows again
    other = os.path.join(tmp_dir, "lost")
    spark.read.parquet(state).write.parquet(other)
    assert jobs.incremental_geocode(spark, _rows(spark, [1, 2, 3]), segments, results, state) == 1
    assert jobs.incremental_geocode(spark, _rows(spark, [1, 2, 3, 4]), segments, results, other) == 2
    assert sorted(r["id"] for r in spark.read.parquet(results).collect()) == ["1", "2", "3", "4"]


def test_damaged_state_is_an_error_and_changes_nothing(spark, segments, tmp_dir):
    results, state, cache = (os.path.join(tmp_dir, n) for n in ("results", "state", "cache"))
    for folder in (state, cache):
        os.mkdir(folder)
        with open(os.path.join(folder, "part-0.parquet"), "w") as f:
            f.write("deliberately not a Parquet file")
    with pytest.raises(Exception):
        jobs.incremental_geocode(spark, _rows(spark, [1]), segments, results, state)
    with pytest.raises(Exception):
        jobs.upsert_geocode_cache(spark, _rows(spark, [1]), segments, cache)
    assert not os.path.exists(results) and os.listdir(state) == os.listdir(cache) == ["part-0.parquet"]


def test_csv_job_keeps_extra_columns(spark, segments, tmp_dir):
    source, target = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out.csv")
    _rows(spark, [1, 2]).select("id", "address", F.lit("x").alias("note")).write.option("header", True).csv(source)
    jobs.csv_to_geocoded_csv(spark, source, target, segments)
    out = spark.read.option("header", True).csv(target)
    assert out.columns[:4] == ["id", "address", "note", "street"] and out.count() == 2


def test_stopped_run_goes_on_with_missing_parts(spark, small, monkeypatch):
    segments = spark.read.parquet(small + "/street_segments.parquet")
    rows = spark.read.parquet(small + "/address_rows.parquet").filter("site_id % 5 = 0")
    rows.write.saveAsTable("resume_rows")
    real, seen = gc.address_results, []

    def stops(after):
        def results(addresses, gaz, max_edits=2):
            if len(seen) == after:
                raise RuntimeError("stopped")
            seen.append(addresses.count())
            return real(addresses, gaz, max_edits)

        return results

    monkeypatch.setattr(gc, "address_results", stops(2))
    with pytest.raises(RuntimeError):
        jobs.resumable_geocode(spark, "resume_rows", "resume_out", segments, parts=3)
    monkeypatch.setattr(gc, "address_results", stops(-1))
    out = jobs.resumable_geocode(spark, "resume_rows", "resume_out", segments, parts=3)
    assert len(seen) == 3 and sum(seen) == rows.select("address").distinct().count()
    monkeypatch.undo()
    assert collections.Counter(map(str, out.collect())) == collections.Counter(map(str, gc.geocode(rows, segments).collect()))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("resume_out_part")]
