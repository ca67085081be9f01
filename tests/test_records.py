"""Record merges, connected components and gazetteer pair queries against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

from geoframe.operators import gazetteer, graph
from tests import brute_geocoder as brute

T = dt.datetime(2026, 3, 1, 12, 0, 0)
ROW_SCHEMA = "id string, address string, site_id long, submitted_at timestamp, loaded_at timestamp"
CHANGE_SCHEMA = "change_id long, id string, op string, address string, changed_at timestamp, loaded_at timestamp"

# Made-up submissions and changes with ties, repeats, late arrivals and unknown ops.
ROWS = [
    ("1", "b st", 1, T, T), ("1", "a st", 1, T, T), ("1", None, 1, T, T), ("1", "a st", 1, T, T),
    ("2", "x", 2, T, T + dt.timedelta(hours=1)), ("2", "y", 2, T, T),
    ("3", "old", 3, T, T), ("4", "keep", 4, T, T), ("5", None, 5, T, T),
]
CHANGES = [
    (10, "1", "U", "new a", T, T), (11, "1", " u", "newer a", T, T),
    (20, "3", "D", None, T + dt.timedelta(days=1), T + dt.timedelta(days=30)),
    (21, "3", "U", "late but older", T + dt.timedelta(hours=1), T + dt.timedelta(days=40)),
    (30, "6", "U", "inserted", T, T), (31, "4", "X", "ignored", T + dt.timedelta(days=2), T),
    (30, "6", "U", "inserted", T, T),
]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_connected_components_match_union_find(spark):
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)]  # one long chain
    edges += [(nodes[45], nodes[50]), (nodes[50], nodes[47]), (nodes[47], nodes[47])]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(ndf, edf).collect()}
    assert got == _union_find(nodes, edges)


SEG_SCHEMA = ("segment_id long, street string, zip string, city string, state string, fips_county string, "
              "prenum string, from_number int, to_number int, from_lat double, from_lon double, to_lat double, "
              "to_lon double")
# Made-up segments: overlapping and parity-separated ranges, near-duplicate names.
SEGS = [
    (1, "Oak St", "01001", "Town", "OH", "39001", None, 100, 198, 40.0, -80.0, 40.001, -80.0),
    (2, "OAK STREET", "01001", "Town", "OH", "39001", "", 150, 250, 40.001, -80.0, 40.002, -80.0),
    (3, "Oak St", "01001", "Town", "OH", "39001", None, 101, 199, 40.0, -80.0, 40.001, -80.0),
    (4, "Oak St", "01001", "Town", "OH", "39001", None, 199, 101, 40.002, -80.0, 40.003, -80.0),
    (5, "Oak Rd", "01001", "Town", "OH", "39001", None, 1, 1000, 40.0, -80.1, 40.01, -80.1),
    (6, "Oka St", "01001", "Town", "OH", "39001", None, None, None, 40.0, -80.1, 40.0, -80.1),
    (7, "Oak St", "01002", "Town", "OH", "39001", "N", 100, 300, 41.0, -80.0, 41.001, -80.0),
]


def _covered(lo, hi):
    a, b = min(lo, hi), max(lo, hi)
    return {n for n in range(a, b + 1) if lo % 2 != hi % 2 or n % 2 == lo % 2}


def test_overlaps_and_near_duplicates(spark):
    df = spark.createDataFrame(SEGS, SEG_SCHEMA)
    got = {(r["segment_a"], r["segment_b"]): (r["first_shared"], r["last_shared"])
           for r in gazetteer.overlaps(df, block=16).collect()}
    expected = {}
    for a, b in itertools.combinations(SEGS, 2):
        if a[7] is None or b[7] is None or a[2] != b[2]:
            continue
        if brute.normalize(a[1]) != brute.normalize(b[1]) or (a[6] or "") != (b[6] or ""):
            continue
        common = _covered(a[7], a[8]) & _covered(b[7], b[8])
        if common:
            expected[(min(a[0], b[0]), max(a[0], b[0]))] = (min(common), max(common))
    assert got == expected
    near = {(r["zip"], r["street_a"], r["street_b"], r["edits"]) for r in gazetteer.street_near_duplicates(df).collect()}
    names = {(s[2], brute.normalize(s[1])) for s in SEGS}
    want = set()
    for (z1, a), (z2, b) in itertools.combinations(sorted(names), 2):
        if z1 == z2 and a != b and 1 <= brute.lev(a, b) <= 2:
            want.add((z1, min(a, b), max(a, b), brute.lev(a, b)))
    assert near == want
