"""Normalising and parsing addresses, including hand-computed goldens."""

from __future__ import annotations

from pyspark.sql import functions as F

from geoframe.functions.text import normalize, with_parsed, PARSED_FIELDS
from geoframe.operators.geocode import geocode
from tests import brute_geocoder as brute

# Made-up addresses exercising case, accents, punctuation, suffix words, ZIP+4,
# the Connecticut rule, prefixes and junk.
SAMPLES = [
    "3333 Burnet Ave Cincinnati OH 45229",
    "3334 Burnet Avenue, Cincinnati, OH 45229",
    "  12 n. main street\tApt 4 Springfield  ct 06101-1234 ",
    "Main St CT",
    "12 CT",
    "12 Oak Ct CT",
    "Crème Brûlée Road, Straße, OH",
    "N12 Lake Rd Sampleton MA 01001",
    "45229",
    "?!",
    "",
    None,
    "PO Box 9513 Fernbrook OH 01000",
    "1423 Meadowlark Ave Lot 7 Fernbrook OH 01000",
    "ÉCOLE 5 RUE",
    "1234567 Long Number St",
    "Rockcrest NC",
    "A\u20ddB \u0903C Rd",
]


def test_normalize_and_parse_match_the_rules(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "address string")
    normed = df.select("address", normalize(F.col("address")).alias("norm"))
    rows = with_parsed(normed, "norm", "").collect()
    for r in rows:
        assert r["norm"] == brute.normalize(r["address"]), r["address"]
        exp = brute.parse(r["norm"])
        got = None if r["norm"] is None else {k: r[k] for k in PARSED_FIELDS}
        assert got == exp if exp is not None else all(r[k] is None for k in PARSED_FIELDS)


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "address string")
    once = df.select(normalize(F.col("address")).alias("n"))
    twice = once.select("n", normalize(F.col("n")).alias("n2"))
    assert all(r["n"] == r["n2"] for r in twice.collect())


SEGMENTS = [
    (1, "Burnet Ave", "45229", "Cincinnati", "OH", "39061", None, 3301, 3399, 39.140000, -84.500000, 39.140980,
     -84.499020),
    (2, "Burnet Ave", "45229", "Cincinnati", "OH", "39061", None, 3398, 3300, 39.140980, -84.499120, 39.140000,
     -84.500100),
    (3, "Lake Rd", "01001", "Sampleton", "MA", "09999", "N", 12, 12, 42.000000, -72.000000, 42.000100, -72.000200),
]
SEGMENT_SCHEMA = (
    "segment_id long, street string, zip string, city string, state string, fips_county string, prenum string, "
    "from_number int, to_number int, from_lat double, from_lon double, to_lat double, to_lon double"
)
GOLDENS = [
    ("3333 Burnet Ave Cincinnati OH 45229", "range", 1.00, 39.140320, -84.499680),
    ("3334 Burnet Avenue, Cincinnati, OH 45229", "range", 1.00, 39.140340, -84.499760),
    ("3333 Burnett Ave Cincinnati OH 45229", "range", 0.95, 39.140320, -84.499680),
    ("3333 Burnet Ave Cincinnati OH 99999", "range", 0.85, 39.140320, -84.499680),
    ("1 Burnet Ave Cincinnati OH 45229", "street", 0.80, 39.140490, -84.499560),
    ("N12 Lake Rd Sampleton MA 01001", "range", 1.00, 42.000050, -72.000100),
    ("45229", "zip", 0.15, 39.140490, -84.499560),
]


def test_hand_computed_goldens(spark):
    segs = spark.createDataFrame(SEGMENTS, SEGMENT_SCHEMA)
    addrs = [g[0] for g in GOLDENS] + ["?!"]
    rows = spark.createDataFrame([(str(i), a) for i, a in enumerate(addrs)], "id string, address string")
    out = {r["address"]: r for r in geocode(rows, segs).collect()}
    for address, precision, score, lat, lon in GOLDENS:
        r = out[address]
        assert (r["precision"], r["score"]) == (precision, score), address
        assert abs(r["lat"] - lat) < 1e-9 and abs(r["lon"] - lon) < 1e-9, address
    assert out["?!"]["error"] == "empty address" and out["?!"]["lat"] is None
