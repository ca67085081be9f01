"""Residence periods, county days, nearest segments, best locations and release refreshes against plain Python."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone

import pytest

from geoframe.functions.text import normalize
from geoframe.operators import geocode as gc
from geoframe.operators.gazetteer import Gazetteer
from geoframe.operators.locations import best_locations
from geoframe.operators.replies import flatten_replies
from geoframe.plans.tables import table


def _utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def _metres(lat, lon, s):
    k = math.cos(math.radians(lat))
    ax, ay = (s.from_lon - lon) * k, s.from_lat - lat
    dx, dy = (s.to_lon - s.from_lon) * k, s.to_lat - s.from_lat
    n = dx * dx + dy * dy
    t = min(1.0, max(0.0, -(ax * dx + ay * dy) / n)) if n else 0.0
    return math.hypot(ax + t * dx, ay + t * dy) * 111_195.08


def test_best_locations(spark, small):
    rows, lookups, segments = (table(spark, small, t) for t in ("address_rows", "lookup_results", "street_segments"))
    got = best_locations(rows, lookups, Gazetteer.build(segments)).collect()
    best = {}
    once = lookups.dropDuplicates(["request_id"]).select("request_id", "address", "returned_at", "result_json")
    for r in flatten_replies(once).collect():
        if r.address is not None and r.lat is not None and r.lon is not None and r.score is not None and r.score >= 0.5:
            best[r.address] = max(best.get(r.address, (0.0,)), (r.score, r.returned_at, r.request_id))
    engine = {r.address: r for r in gc.geocode_threshold(rows, segments).collect()}
    assert len(got) == rows.count()
    assert {r.source for r in got} == {"lookup", "engine", "none"}
    for r in got:
        ours = engine[r.address]
        if r.address in best:
            assert (r.source, r.score) == ("lookup", best[r.address][0])
        elif ours.status == "geocoded":
            assert (r.source, r.zip, r.lat, r.lon, r.score) == ("engine", ours.zip, ours.lat, ours.lon, ours.score)
        else:
            assert (r.source, r.zip, r.lat, r.score) == ("none", None, None, None)
