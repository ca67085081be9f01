"""Report and gazetteer queries against plain-Python computations on the odd tables."""

from __future__ import annotations

import collections
import math

import pytest
from geoframe.plans import reports
from tests import brute_geocoder as brute


@pytest.fixture(scope="module")
def odd_data(spark, odd):
    rows = [r.asDict() for r in spark.read.parquet(odd + "/address_rows.parquet").collect()]
    segs = [r.asDict() for r in spark.read.parquet(odd + "/street_segments.parquet").collect()]
    counties = {r["fips_county"]: r.asDict() for r in spark.read.parquet(odd + "/counties.parquet").collect()}
    gaz = brute.Gaz(segs)
    return rows, segs, counties, gaz, brute.threshold(rows, gaz)


def test_county_precision_unmatched(spark, odd, odd_data):
    rows, _, counties, _, thr = odd_data
    geocoded = [r for r in thr if r["status"] == "geocoded"]
    want = collections.defaultdict(lambda: [0, set()])
    for r in geocoded:
        want[r["fips_county"]][0] += 1
        want[r["fips_county"]][1].add(r["id"])
    got = {r["fips_county"]: (r["rows"], r["ids"], r["county_name"]) for r in
           reports.county_counts(spark, odd).collect()}
    assert got == {k: (v[0], len(v[1]), counties.get(k, {}).get("county_name")) for k, v in want.items()}
    prec = collections.defaultdict(list)
    for r in geocoded:
        prec[(r["state"], r["precision"])].append(r)
    got = {(r["state"], r["precision"]): (r["rows"], r["ids"], round(r["mean_score"], 9)) for r in
           reports.geocode_precision_by_state(spark, odd).collect()}
    assert got == {k: (len(v), len({r["id"] for r in v}), round(sum(r["score"] for r in v) / len(v), 9))
                   for k, v in prec.items()}
    groups = collections.defaultdict(list)
    for r in thr:
        if r["status"] == "no_match":
            groups[brute.normalize(r["address"])].append(r)
    ranked = sorted(groups.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:100]
    got = [(r["rank"], r["norm"], r["rows"], r["example"]) for r in
           reports.unmatched_addresses_top(spark, odd).orderBy("rank").collect()]
    assert got == [(i + 1, k, len(v), min(r["address"] for r in v)) for i, (k, v) in enumerate(ranked)]


def test_points_lie_on_their_segments(spark, odd):
    out = reports.point_on_segment_check(spark, odd)
    assert out.count() > 0
    assert out.filter("not on_segment").count() == 0


def _brute_candidates(odd_data):
    rows, _, _, gaz, _ = odd_data
    norms = collections.Counter(brute.normalize(r["address"]) for r in rows)
    norms.pop(None, None)
    return norms, {n: brute.candidates(n, gaz) for n in norms}


def test_ambiguous_and_state_zip_mismatch(spark, odd, odd_data):
    norms, cands = _brute_candidates(odd_data)
    want = {n: (len(c), c[0]["score"], sorted({x["precision"] for x in c}), norms[n])
            for n, c in cands.items() if len(c) > 1}
    got = {r["norm"]: (r["candidates"], r["score"], list(r["precisions"]), r["rows"])
           for r in reports.ambiguous_addresses(spark, odd).collect()}
    assert got == want
    gaz = odd_data[3]
    zip_states = collections.defaultdict(set)
    for s in gaz.segs:
        zip_states[s["zip"]].add(s["state"])
    want = {}
    for n, c in norms.items():
        p = brute.parse(n)
        if p["zip"] and p["state"] and p["zip"] in zip_states and p["state"] not in zip_states[p["zip"]]:
            want[n] = (p["zip"], p["state"], sorted(zip_states[p["zip"]]), c)
    got = {r["norm"]: (r["zip"], r["state"], list(r["zip_states"]), r["rows"])
           for r in reports.state_zip_mismatch(spark, odd).collect()}
    assert got == want


def test_quantiles_and_sampled_rates_within_tolerance(spark, odd, odd_data):
    rows, _, _, _, thr = odd_data
    scores = collections.defaultdict(list)
    status = collections.defaultdict(list)
    for r in thr:
        if r["score"] is not None:
            scores[r["site_id"]].append(r["score"])
        status[r["site_id"]].append(r["status"] == "geocoded")
    for r in reports.approx_score_quantiles(spark, odd).collect():
        s = sorted(scores[r["site_id"]])
        assert r["scored"] == len(s)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            positions = [i for i, x in enumerate(s) if x == v]
            assert positions and min(abs(i - q * len(s)) for i in positions) <= max(1.0, 0.01 * len(s))
    for r in reports.match_rate_estimate(spark, odd).collect():
        exact = sum(status[r["site_id"]]) / len(status[r["site_id"]])
        assert abs(r["share"] - exact) <= 4 * math.sqrt(0.25 / r["sampled"]) + 0.01
        assert r["low"] <= r["share"] <= r["high"]


def _valid_segments(segs, counties):
    content = ["street", "zip", "city", "state", "fips_county", "prenum", "from_number", "to_number",
               "from_lat", "from_lon", "to_lat", "to_lon"]
    first = {}
    for s in sorted(segs, key=lambda s: s["segment_id"]):
        first.setdefault(tuple(s[c] for c in content), s["segment_id"])
    out = []
    for s in segs:
        ok = s["from_number"] is not None and s["to_number"] is not None
        ok &= len(s["zip"]) == 5 and s["zip"].isascii() and s["zip"].isdigit()
        ok &= len(s["state"]) == 2 and s["state"].isascii() and s["state"].isalpha() and s["state"].isupper()
        f = s["fips_county"]
        ok &= len(f) == 5 and f.isascii() and f.isdigit() and f in counties
        ok &= all(not math.isnan(v) and abs(v) <= 90 for v in (s["from_lat"], s["to_lat"]))
        ok &= all(not math.isnan(v) and abs(v) <= 180 for v in (s["from_lon"], s["to_lon"]))
        ok &= not (s["from_lat"] == s["to_lat"] and s["from_lon"] == s["to_lon"])
        ok &= first[tuple(s[c] for c in content)] == s["segment_id"]
        if ok:
            out.append(s)
    return out


def test_update_diff(spark, odd, odd_data):
    rows, segs, counties, gaz, _ = odd_data
    norms = collections.Counter(brute.normalize(r["address"]) for r in rows)
    norms.pop(None, None)
    probe = [{"address": n} for n in sorted(norms)]
    old = brute.threshold(probe, gaz)
    new = brute.threshold(probe, brute.Gaz(_valid_segments(segs, counties)))
    fields = ("status", "precision", "score", "lat", "lon")
    want = {}
    for o, n in zip(old, new):
        if any(o[f] != n[f] for f in fields):
            want[o["address"]] = tuple(o[f] for f in fields) + tuple(n[f] for f in fields) + (norms[o["address"]],)
    got = {}
    for r in reports.gazetteer_update_diff(spark, odd).collect():
        got[r["norm"]] = (r["old_status"], r["old_precision"], r["old_score"], r["old_lat"], r["old_lon"],
                          r["new_status"], r["new_precision"], r["new_score"], r["new_lat"], r["new_lon"], r["rows"])
    assert got == want


def _their_best(text):
    import json
    import re as _re

    try:
        value = json.loads(text)
    except Exception:
        return None
    if not isinstance(value, list) or not all(isinstance(o, dict) for o in value):
        return None
    best = None
    for pos, obj in enumerate(value):
        vals = {k: (v if v is None or isinstance(v, str) else json.dumps(v)) for k, v in obj.items()}

        def num(k):
            v = vals.get(k)
            ok = v is not None and _re.match(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", v)
            return float(v.strip()) if ok else None

        lat, lon, score = num("lat"), num("lon"), num("score")
        if lat is None or lon is None:
            continue
        key = (score is not None, score if score is not None else 0.0, -pos)
        if best is None or key > best[0]:
            best = (key, lat, lon, vals.get("zip"))
    return best


def test_lookup_agreement(spark, odd, odd_data):
    _, _, _, gaz, _ = odd_data
    replies = {r["request_id"]: r.asDict() for r in spark.read.parquet(odd + "/lookup_results.parquet").collect()}
    want = {}
    for rid, r in replies.items():
        theirs = _their_best(r["result_json"]) if r["result_json"] is not None else None
        norm = brute.normalize(r["address"]) if r["address"] is not None else None
        if theirs is None or norm is None:
            continue
        cs = brute.candidates(norm, gaz)
        if not cs:
            continue
        cs.sort(key=lambda c: (-c["score"], brute._nulls_last(c["state"]), brute._nulls_last(c["zip"]),
                               brute._nulls_last(c["street"]), (c["segment_id"] is None, c["segment_id"] or 0)))
        ours = cs[0]
        want[rid] = (theirs[1], theirs[2], ours["lat"], ours["lon"], theirs[3] is not None and theirs[3] == ours["zip"])
    got = {r["request_id"]: (r["their_lat"], r["their_lon"], r["our_lat"], r["our_lon"], r["same_zip"], r["distance_m"])
           for r in reports.lookup_vs_geocode_agreement(spark, odd).collect()}
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert g[:5] == w
        p1, p2 = math.radians(w[0]), math.radians(w[2])
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(w[3] - w[1]) / 2) ** 2
        assert abs(g[5] - 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))) < 1e-6
