"""Profiles of submitted addresses against plain-Python computations on the odd tables."""

from __future__ import annotations

import collections
import re

import pytest

from geoframe.operators import profiling
from geoframe.operators.geocode import address_dictionary
from tests import brute_geocoder as brute


@pytest.fixture(scope="module")
def data(spark, odd):
    rows_df = spark.read.parquet(odd + "/address_rows.parquet")
    rows = [r.asDict() for r in rows_df.collect()]
    for r in rows:
        r["norm"] = brute.normalize(r["address"])
    return rows_df, rows


def test_frequent_norms_are_exact_hot_keys(data):
    rows_df, rows = data
    counts = collections.Counter(r["norm"] for r in rows if r["norm"] is not None)
    n = sum(counts.values())
    got = {r["norm"]: r["rows"] for r in profiling.frequent_norms(rows_df).collect()}
    assert all(counts[k] == v for k, v in got.items())
    assert {k for k, v in counts.items() if v > 0.005 * n} <= set(got)
    assert all(counts[k] >= 0.0025 * n for k in got)


def test_distinct_estimates_within_bounds(data):
    rows_df, rows = data
    exact = collections.defaultdict(set)
    for r in rows:
        if r["norm"] is not None:
            exact[r["site_id"]].add(r["norm"])
    for r in profiling.approx_distinct_addresses_by_site(rows_df).collect():
        true = len(exact.get(r["site_id"], ()))
        assert abs(r["distinct_addresses"] - true) <= max(2, 0.05 * true)


def test_quality_flags(data):
    rows_df, rows = data
    want = collections.defaultdict(collections.Counter)
    for r in rows:
        c = want[r["site_id"]]
        c["rows"] += 1
        c["long_text"] += int(r["address"] is not None and len(r["address"]) > 200)
        if r["norm"] is None:
            c["blank"] += 1
            continue
        p = brute.parse(r["norm"])
        toks = r["norm"].split(" ")
        c["no_number"] += int(p["number"] is None)
        c["no_zip"] += int(p["zip"] is None)
        c["po_box"] += int(bool(re.search(r"(^| )(PO|P O) BOX( |$)", r["norm"])))
        c["unit"] += int(any(t in {"APT", "UNIT", "STE", "SUITE", "LOT", "RM"} for t in toks))
    got = profiling.address_quality_by_site(address_dictionary(rows_df), rows_df).collect()
    names = ("rows", "blank", "no_number", "no_zip", "po_box", "unit", "long_text")
    assert {r["site_id"]: tuple(r[k] for k in names) for r in got} == {
        s: tuple(c[k] for k in names) for s, c in want.items()
    }


def test_repeat_counts_carry_each_row_three_times_at_most(spark):
    rows = spark.sql("select 'x' id, '1 Oak St' address, 1L site_id, timestamp '2026-01-01 00:00:00' submitted_at")
    plan = profiling.address_repeat_counts(rows)._jdf.queryExecution().sparkPlan().toString()
    assert "Expand" not in plan and plan.count("Generate explode") == 1
