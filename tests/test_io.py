"""CSV round trips, single-file export and catalog tables."""

from __future__ import annotations

import os
import random
import threading

import pytest

from geoframe.sources import io

# Made-up rows with awkward text: commas, doubled quotes, outer spaces, newlines, empties.
ROWS = [
    ("007", 'a, "quoted" text'),
    ("8", "  outer spaces  "),
    ("9", "two\nlines"),
    ("10", ""),
    ("11", None),
    ("11", None),
]


def test_csv_round_trip_and_single_file(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, "id string, address string").repartition(3)
    path = io.csv_export(df, os.path.join(tmp_dir, "out.csv"))
    assert os.path.isfile(path)
    assert os.listdir(tmp_dir) == ["out.csv"]
    back = sorted(io.csv_scan(spark, path).collect(), key=lambda r: (r[0], r[1] or ""))
    expected = sorted([(i, a if a else None) for i, a in ROWS], key=lambda r: (r[0], r[1] or ""))
    assert [tuple(r) for r in back] == expected
    again = io.csv_export(df.limit(1), path)  # rerun replaces the file
    assert io.csv_scan(spark, again).count() == 1


def test_empty_export_has_header_only(spark, tmp_dir):
    df = spark.createDataFrame([], "id string, address string")
    path = io.csv_export(df, os.path.join(tmp_dir, "empty.csv"))
    with open(path) as fh:
        assert fh.read().strip() == "id,address"


def test_sink_overwrites_and_keeps_types(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "sink")
    io.csv_sink(spark.createDataFrame([("x",)], "old string"), folder)
    df = spark.sql("select '1' as id, timestamp'2026-01-02 03:04:05.123456' as at")
    io.csv_sink(df, folder)
    back = io.csv_scan(spark, folder, schema=df.schema).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]
    texts = spark.createDataFrame(ROWS, "id string, address string")
    io.csv_sink(texts, folder)
    exact = io.csv_scan(spark, folder, schema=texts.schema, keep_empty=True).collect()
    assert sorted(map(tuple, exact), key=str) == sorted(ROWS, key=str)


def test_table_replace_drops_old_schema(spark, tmp_dir):
    name = "gf_test_replace"
    io.table_replace(spark.createDataFrame([(1, "a")], "n int, s string"), name, path=os.path.join(tmp_dir, "t1"))
    df = spark.createDataFrame(ROWS, "id string, address string")
    out = io.table_replace(df, name, path=os.path.join(tmp_dir, "t2"))
    assert out.columns == ["id", "address"] and out.count() == len(ROWS)
    assert io.table_scan(spark, name, by_sql=True).count() == len(ROWS)


def test_geocode_refuses_result_column_without_prefix(spark):
    from geoframe.operators.geocode import geocode

    rows = spark.createDataFrame([("1", "x", "y")], "id string, address string, zip string")
    segs = spark.createDataFrame([], "segment_id long, street string, zip string, city string, state string, "
                                     "fips_county string, prenum string, from_number int, to_number int, "
                                     "from_lat double, from_lon double, to_lat double, to_lon double")
    with pytest.raises(ValueError):
        geocode(rows, segs)


def test_validated_gazetteer_is_split_into_clean_and_quarantine(spark, odd, tmp_dir):
    from geoframe.plans import jobs

    segs = spark.read.parquet(odd + "/street_segments.parquet")
    counties = spark.read.parquet(odd + "/counties.parquet")
    clean_path, bad_path = os.path.join(tmp_dir, "clean"), os.path.join(tmp_dir, "quarantine")
    checks = jobs.publish_validated_gazetteer(segs, counties, clean_path, bad_path)
    clean, bad = spark.read.parquet(clean_path), spark.read.parquet(bad_path)
    assert clean.count() + bad.count() == segs.count()
    assert clean.count() == checks.filter("valid").count()
    assert bad.filter("size(reasons) = 0").count() == 0
    assert {r[0] for r in clean.select("segment_id").collect()} == {
        r[0] for r in checks.filter("valid").select("segment_id").collect()
    }


def test_geocode_with_prefix_keeps_input_columns(spark):
    from geoframe.operators.geocode import geocode
    from tests.test_text import SEGMENT_SCHEMA, SEGMENTS

    rows = spark.createDataFrame([("1", "3333 Burnet Ave Cincinnati OH 45229", "input zip")],
                                 "id string, address string, zip string")
    out = geocode(rows, spark.createDataFrame(SEGMENTS, SEGMENT_SCHEMA), prefix="geo_").collect()
    assert len(out) == 1 and out[0]["zip"] == "input zip" and out[0]["geo_zip"] == "45229"
    assert out[0]["geo_precision"] == "range" and out[0]["geo_score"] == 1.0


@pytest.mark.parametrize("parts", [0, 2])
def test_export_needs_exactly_one_part(spark, tmp_dir, monkeypatch, parts):
    df = spark.createDataFrame(ROWS, "id string, address string")
    path = io.csv_export(df, os.path.join(tmp_dir, "out.csv"))
    before = open(path).read()

    def listed(fs, folder):
        for i in range(2):
            fs.create(type_path(folder, "part-{}.csv".format(i))).close()
        if parts == 0:
            for status in fs.listStatus(folder):
                fs.delete(status.getPath(), False)
        return real(fs, folder)

    type_path = spark._jvm.org.apache.hadoop.fs.Path
    real = io.single_part
    monkeypatch.setattr(io, "single_part", listed)
    with pytest.raises(RuntimeError):
        io.csv_export(df.limit(1), path)
    assert os.listdir(tmp_dir) == ["out.csv"] and open(path).read() == before


@pytest.mark.parametrize("external", [False, True])
def test_failed_replacement_leaves_the_old_table(spark, tmp_dir, external):
    name, path = "kept_{}".format(external).lower(), tmp_dir if external else None
    io.table_replace(spark.range(3), name, path=path)
    with pytest.raises(Exception):
        io.table_replace(spark.range(5).selectExpr("raise_error('stopped') as id"), name, path=path)
    assert spark.table(name).count() == 3 and _versions(spark, name, path) == 1
    # a table may be replaced by rows computed from itself
    assert io.table_replace(spark.table(name).selectExpr("id", "id + 1 as next"), name, path=path).columns == ["id", "next"]
    assert spark.table(name).count() == 3
    assert _versions(spark, name, path) == 1


def _versions(spark, name, path):
    """How many contents of a table exist, in the catalog and as folders."""
    tables = [t.name for t in spark.catalog.listTables() if t.name.startswith(name + "_")]
    root = path or spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    folders = [f for f in os.listdir(root) if f.startswith("version-" if path else name + "_")]
    assert len(tables) == len(folders)
    return len(tables)


@pytest.mark.parametrize("step", ["saveAsTable", "view"])
def test_failure_before_the_switch_keeps_plain_and_published_tables(spark, monkeypatch, step):
    name = "switch_" + step.lower()
    spark.range(4).write.saveAsTable(name)  # not written by the library
    real = spark.sql

    def fail_at_view(text, *args, **kwargs):
        if text.startswith("CREATE OR REPLACE VIEW"):
            raise RuntimeError("stopped")
        return real(text, *args, **kwargs)

    new = spark.range(7) if step == "view" else spark.range(7).selectExpr("raise_error('stopped') AS id")
    for before in (4, 5):
        with monkeypatch.context() as patch:
            if step == "view":
                patch.setattr(type(spark), "sql", lambda self, text, *a, **k: fail_at_view(text, *a, **k))
            with pytest.raises(Exception, match="stopped"):
                io.table_replace(new, name)
        assert spark.table(name).count() == before
        io.table_replace(spark.range(5), name)
    assert _versions(spark, name, None) == 1


def test_readers_always_find_the_table(spark):
    name, stop, seen = "always_there", threading.Event(), []
    io.table_replace(spark.range(1), name)

    def read():
        while not stop.is_set():
            seen.append(len(spark.table(name).columns))

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 5):
        io.table_replace(spark.range(3).selectExpr(*("id AS c{}".format(i) for i in range(n))), name)
    stop.set()
    reader.join()
    assert seen and set(seen) <= {1, 2, 3, 4}


@pytest.mark.parametrize("size", [400, 5_000])
def test_one_large_csv_is_read_by_many_tasks(spark, tmp_dir, size):
    rng = random.Random(5)
    parts = ["a", "b,", '"', "\n", "\n\n", " ", '"x"', "some text", "\r\n", "é"]  # made-up fields with breaks and quotes
    rows = [(str(i), "".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) if i % 7 else None, "z" * rng.randint(0, 4)) for i in range(400)]
    rows[200] = ("200", "\n".join("line {}".format(i) for i in range(400)), "end")  # longer than a part
    path = io.csv_export(spark.createDataFrame(rows, "id string, `my text` string, c string"), os.path.join(tmp_dir, "large.csv"))
    whole = sorted(map(tuple, io.csv_scan(spark, path, keep_empty=True).collect()), key=str)
    assert whole == sorted(rows, key=str)
    settings = {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        split = io.csv_scan(spark, path, keep_empty=True)
        assert split.columns == ["id", "my text", "c"]
        assert split.rdd.getNumPartitions() > os.path.getsize(path) // size
        assert sorted(map(tuple, split.collect()), key=str) == whole
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
