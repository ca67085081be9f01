"""Decoding and flattening lookup replies, and the caller-supplied lookup forms."""

from __future__ import annotations

import json
import time

import pytest

from geoframe.operators import lookup, replies

# Made-up replies of an outside lookup program, including broken ones.
REPLIES = [
    (1, "a", "1 Main St", '[{"street": "Main St", "zip": "01001", "lat": "42.5", "lon": " -72.25 ", "score": "0.9"}]'),
    (2, "b", "2 Main St", "[]"),
    (3, "c", "3 Main St", '[{"error": "lookup failed: \\"quoted\\""}]'),
    (4, "d", "4 Main St", "not json"),
    (5, "e", "5 Main St", '[{"zip": "01001", "lat": "n/a", "source": "manual"}]'),
    (6, "f", None, None),
    (7, "g", "7 Main St", ""),
    (8, "h", "8 Main St", "null"),
    (9, "i", "9 Main St", "{}"),
    (10, "j", "10 Main St", '[{"lat": 42.5, "lon": -72, "score": 1, "Street": "X"}, {"zip": "02002"}]'),
]
SCHEMA = "request_id long, id string, address string, result_json string"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(REPLIES, SCHEMA)


def test_decode_and_error_rows(df):
    parsed = {r["request_id"]: r["candidates"] for r in replies.parse_results(df).collect()}
    assert parsed[2] == [] and parsed[4] is None and parsed[6] is None and parsed[7] is None
    assert parsed[8] is None and parsed[9] is None
    assert parsed[10][0]["lat"] == "42.5" and parsed[10][0]["lon"] == "-72" and parsed[10][0]["Street"] == "X"
    fixed = {r["request_id"]: r["candidates"] for r in replies.error_rows(replies.parse_results(df)).collect()}
    assert fixed[4] == [{"error": "invalid result"}] and fixed[2] == []
    assert fixed[3] == [{"error": 'lookup failed: "quoted"'}]


def test_explode_widen_typed(df):
    ex = replies.explode_results(replies.parse_results(df))
    assert ex.count() == 5
    kept = replies.explode_results(replies.parse_results(df), keep_unmatched=True)
    assert kept.count() == 5 + 6
    typed = {r["request_id"]: r for r in replies.typed_results(replies.widen_results(ex.drop("pos"))).collect()}
    assert typed[1]["lat"] == 42.5 and typed[1]["lon"] == -72.25 and typed[1]["zip"] == "01001"
    assert typed[5]["lat"] is None and typed[5]["zip"] == "01001"
    with pytest.raises(ValueError):
        replies.widen_results(ex.withColumnRenamed("address", "zip"))
    pre = replies.widen_results(ex.withColumnRenamed("address", "zip"), prefix="geo_")
    assert "geo_zip" in pre.columns and "zip" in pre.columns


def test_error_summary(df):
    rows = df.unionByName(df.filter("request_id = 4"))  # a redelivered copy counts once
    out = {r["error"]: (r["requests"], r["ids"]) for r in replies.error_summary(rows).collect()}
    assert out["invalid result"] == (5, 5)
    assert out['lookup failed: "quoted"'] == (1, 1)


def _recorded(text):
    # stand-in lookup for the test: the recorded reply, raising when it does not decode
    value = json.loads(text)
    if not isinstance(value, list):
        raise ValueError("invalid result")
    return value


def test_three_lookup_forms_agree(df):
    src = df.filter("result_json is not null and result_json not in ('', 'not json')")
    a = lookup.lookup_udf(src, "result_json", _recorded).select("request_id", "candidates")
    b = lookup.lookup_json_udf(src, "result_json", lambda t: (_recorded(t), t)[1]).select("request_id", "candidates")
    ea = {r[0]: r[1] for r in a.collect()}
    eb = {r[0]: r[1] for r in b.collect()}
    assert ea[8] == [{"error": "invalid result"}] and ea[9] == [{"error": "invalid result"}]
    assert ea[10][0]["lat"] == "42.5"
    assert ea == eb
    flat = lookup.lookup_partitions(src.repartition(3), "result_json", _recorded, keep=["request_id"])
    got = [(r["request_id"], r["lat"], r["error"]) for r in flat.collect()]
    assert (10, 42.5, None) in got and (8, None, "invalid result") in got
    assert len(got) == sum(len(v) for v in ea.values())


def test_lookup_called_once_per_row_through_explode(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(text):
        calls.add(1)
        return [{"zip": "01001"}, {"zip": "01002"}] if text.split()[0].endswith("1") else []

    rows = spark.createDataFrame([(str(i), "{} Main St".format(i)) for i in range(40)], "id string, address string")
    with_cands = lookup.lookup_udf(rows.repartition(4), "address", counted)
    out = replies.explode_results(with_cands).filter("candidate is not null")
    assert out.count() == 8
    assert calls.value == 40


def test_decoding_keeps_number_text_and_refuses_other_text(spark):
    # made-up replies: reply text, decoded candidates
    cases = {
        '[{"a": 1.50, "b": 1e-5, "c": 0.12345678901234567890, "d": -0}]': [
            {"a": "1.50", "b": "1e-5", "c": "0.12345678901234567890", "d": "-0"}
        ],
        '[{"a": "x: 12, \\"7\\" 3.0", "b": true, "c": null}]': [{"a": 'x: 12, "7" 3.0', "b": "true", "c": None}],
        '[{"a": {"b": [1.0, "2"]}}]': [{"a": '{"b":[1.0,"2"]}'}],
        "[null]": None,
        "[1]": None,
        '[{"a":1}] junk': None,
        '[{"a":1}]} x': None,
        '[{"a": 01}]': None,
        "[{'a': 1}]": None,
        " [] ": [],
        '[{"a": "' + "long 1 " * 20000 + '"}]': [{"a": "long 1 " * 20000}],
    }
    df = spark.createDataFrame([(t,) for t in cases], "result_json string")
    got = {r[0]: r[1] for r in df.select("result_json", replies.decode(df["result_json"])).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text[:80]


def test_widen_dynamic_takes_any_number_of_keys(spark):
    df = spark.range(1500).selectExpr("id", "map(concat('k', id), 'v') as candidate")
    wide = replies.widen_dynamic(df)
    assert len(wide.columns) == 1501
    assert wide.filter("id = 7").select("k7", "k8").first() == ("v", None)


def test_partition_lookup_keeps_large_ids_beside_nulls(spark):
    df = spark.createDataFrame([(9007199254740993, "a"), (None, "b")], "big long, address string").coalesce(1)
    out = lookup.lookup_partitions(df, "address", lambda t: [{"zip": t}], keep=["big"]).collect()
    assert {(r["big"], r["zip"]) for r in out} == {(9007199254740993, "a"), (None, "b")}


def test_attach_results_equals_a_plain_join(spark):
    from geoframe.schema import RESULT_FIELDS, RESULT_TYPES

    rows = spark.createDataFrame(
        [(i, [None, "hot", "hot", "cold{}".format(i), "none"][i % 5], {"k": str(i)}) for i in range(200)],
        "id long, address string, extra map<string,string>",
    )
    found = [("hot", "1"), ("hot", "2"), ("hot", "2"), (None, "3"), ("cold3", "4")]
    typed = ["cast({} as {}) as {}".format("zip" if f == "zip" else "null", RESULT_TYPES[f], f) for f in RESULT_FIELDS]
    results = spark.createDataFrame(found, "address string, zip string").selectExpr("address", *typed)
    for keep in (False, True):
        expected = []
        for r in rows.collect():
            zips = sorted({z for a, z in found if a == r["address"]}) or ([None] if keep else [])
            expected += [(r["id"], z) for z in zips]
        out = replies.attach_results(rows, results, keep_unmatched=keep)
        assert out.columns == ["id", "address", "extra", *RESULT_FIELDS]
        got = [(r["id"], r["zip"]) for r in out.collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_partition_lookups_wait_together(spark, tmp_path):
    """A slow service is asked once per row, several rows at a time, and rows keep their order."""
    log = str(tmp_path / "calls")

    def slow(text):
        with open(log, "a") as file:
            file.write(text + "\n")
        time.sleep(0.05)
        return [{"zip": text}] * (int(text) % 3)

    df = spark.range(160, numPartitions=1).selectExpr("string(id) AS address", "id")
    begun = time.monotonic()
    out = lookup.lookup_partitions(df, "address", slow, keep=["id"], calls=16).collect()
    assert time.monotonic() - begun < 0.6 * 160 * 0.05
    assert [(r["id"], r["zip"]) for r in out] == [(i, str(i)) for i in range(160) for _ in range(i % 3)]
    with open(log) as file:
        assert sorted(map(int, file)) == list(range(160))
