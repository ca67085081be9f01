"""Stored gazetteers: updates equal rebuilds, and matching reads the index."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

from geoframe.operators import gazetteer as gz
from geoframe.operators import gazetteer_store as store
from geoframe.operators.geocode import geocode_threshold
from tests.test_text import SEGMENT_SCHEMA, SEGMENTS


def _bag(df, columns=None):
    return collections.Counter(tuple(r) for r in df.select(*sorted(columns or df.columns)).collect())


@pytest.fixture(scope="module")
def segments(spark, odd):
    return spark.read.parquet(odd + "/street_segments.parquet")


@pytest.fixture(scope="module")
def stored(spark, segments):
    """A gazetteer of an earlier release, brought to the given one."""
    earlier = segments.filter("segment_id % 7 != 0").withColumn("street", F.when(F.col("segment_id") % 11 == 1, F.concat(F.lit("Old "), "street")).otherwise(F.col("street")))
    store.store_gazetteer(earlier, "gaz_update")
    return store.update_gazetteer(segments, "gaz_update")


def test_update_equals_rebuild(spark, segments, stored):
    rebuilt = store.store_gazetteer(segments, "gaz_rebuilt")
    for part in ("segments", "streets", "zips", "cities", "city_zips", "variants"):
        assert _bag(getattr(stored, part)) == _bag(getattr(rebuilt, part)), part
    changes = store.release_changes(spark, "gaz_update")
    assert {r["change"] for r in changes.select("change").distinct().collect()} == {"added", "changed", "unchanged"}
    assert changes.count() == stored.streets.count() + stored.zips.count() + stored.cities.count()


def test_failed_update_leaves_the_stored_release(spark, segments, stored):
    tables = {t.name for t in spark.catalog.listTables()}
    with pytest.raises(Exception):
        store.update_gazetteer(segments.withColumn("zip", F.expr("raise_error('stopped')").cast("string")), "gaz_update")
    assert {t.name for t in spark.catalog.listTables()} == tables
    assert store.load_gazetteer(spark, "gaz_update").segments.count() == segments.count()


def test_stored_index_finds_the_same_streets(spark, segments, stored, odd):
    rows = spark.read.parquet(odd + "/address_rows.parquet").filter("site_id % 4 = 0")
    assert _bag(geocode_threshold(rows, stored)) == _bag(geocode_threshold(rows, segments))
    one = spark.createDataFrame([("10001",)], "zip string")
    plan = store.variants_near(stored.variants, one)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*area#\d+ = 10\)", plan)


def test_endless_ranges_stay_small(spark):
    first = dict(zip([c.split()[0] for c in SEGMENT_SCHEMA.split(", ")], SEGMENTS[0], strict=True))
    made = [{**first, "segment_id": i, "from_number": a, "to_number": b} for i, (a, b) in enumerate([(1, 2_147_483_647), (200, 298), (-5, 90), (299, 201), (2_147_483_646, 4)])]
    segs = spark.createDataFrame([tuple(m.values()) for m in made], SEGMENT_SCHEMA)
    ranges, levels = gz.Gazetteer.build(segs).number_ranges
    assert len(levels) <= 3 and ranges.withColumn("b", F.explode(gz.touched_blocks("low", "high", "level"))).count() <= 2 * len(made)

    def numbers(a, b):
        """Smallest and largest number and the parity of a range, if it has one."""
        return min(a, b), max(a, b), a % 2 if a % 2 == b % 2 else None

    want = set()
    for i, x in enumerate(made):
        for y in made[i + 1 :]:
            (lo1, hi1, p1), (lo2, hi2, p2) = numbers(x["from_number"], x["to_number"]), numbers(y["from_number"], y["to_number"])
            lo, hi, parity = max(lo1, lo2), min(hi1, hi2), p2 if p1 is None else p1
            if None not in (p1, p2) and p1 != p2:
                continue
            lo, hi = (lo, hi) if parity is None else (lo + (parity - lo) % 2, hi - (hi - parity) % 2)
            if lo <= hi:
                want.add((x["segment_id"], y["segment_id"], lo, hi))
    got = gz.overlaps(segs).select("segment_a", "segment_b", "first_shared", "last_shared").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
