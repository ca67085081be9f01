"""Lookup backlog, coverage gaps and the county rollup against plain-Python results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geoframe.operators import backlog, gazetteer
from geoframe.operators.replies import decode
from geoframe.plans.tables import table
from tests.brute_geocoder import normalize


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_reply_latency(spark, folder):
    rows, replies = table(spark, folder, "address_rows"), table(spark, folder, "lookup_results")
    sent = defaultdict(list)
    for r in rows.selectExpr("id", "address", "unix_micros(submitted_at)", "unix_micros(loaded_at)", "site_id", "to_date(submitted_at)").collect():
        sent[r[0], r[1]].append((r[2], r[3], -r[4], r[5]))
    waits = defaultdict(list)
    asked = {r[0]: r for r in replies.selectExpr("request_id", "id", "address", "unix_micros(returned_at)").collect()}
    for _, i, address, at in asked.values():
        best = max((s for s in sent[i, address] if s[1] <= at), default=None)
        waits[(-best[2], best[3]) if best else (None, None)].append((at - best[0]) / 1_000_000 if best else None)
    expected = {}
    for key, found in waits.items():
        if key[0] is None:
            expected[key] = (len(found), None, None, None)
            continue
        found.sort()
        n = len(found)
        expected[key] = (n, found[-(-n * 50 // 100) - 1], found[-(-n * 95 // 100) - 1], found[-1])
    got = {(r[0], r[1]): tuple(r[2:]) for r in backlog.reply_latency(rows, replies).collect()}
    assert got == expected


def test_pending_addresses(spark, folder):
    rows, replies = table(spark, folder, "address_rows"), table(spark, folder, "lookup_results")
    counts, first = Counter(), {}
    for address, loaded in rows.select("address", "loaded_at").collect():
        counts[address] += 1
        first[address] = min(loaded, first.get(address, loaded))
    answered, failed = set(), defaultdict(list)
    decoded = replies.select("request_id", "address", "returned_at", decode(F.col("result_json"))).collect()
    for request, address, at, found in {r[0]: r for r in decoded}.values():
        errors = ["invalid result"] if found is None else [c["error"] for c in found if "error" in c]
        if errors:
            failed[address].append((at, request, errors[0]))
        else:
            answered.add(address)
    expected = {
        a: (n, first[a], len(failed[a]), max(failed[a], default=(None,))[-1])
        for a, n in counts.items()
        if normalize(a) is not None and a not in answered
    }
    got = {r[0]: tuple(r[1:]) for r in backlog.pending_addresses(rows, replies).collect()}
    assert got == expected


def test_coverage_gaps(spark, folder):
    segments = table(spark, folder, "street_segments")
    covered = defaultdict(set)
    for r in segments.filter("from_number is not null and to_number is not null").collect():
        low, high = sorted((r["from_number"], r["to_number"]))
        street = normalize(r["street"])
        for n in range(low, high + 1, 2 if (high - low) % 2 == 0 else 1) if street else ():
            covered[r["zip"], street, (r["prenum"] or "").upper() or None, n % 2].add(n)
    expected = set()
    for (z, street, prenum, odd), numbers in covered.items():
        ordered = sorted(numbers)
        for a, b in zip(ordered, ordered[1:]):
            if b > a + 2:
                expected.add((z, street, prenum, "odd" if odd else "even", a + 2, b - 2, (b - a) // 2 - 1))
    got = [tuple(r) for r in gazetteer.coverage_gaps(segments).collect()]
    assert len(got) == len(expected) and set(got) == expected
