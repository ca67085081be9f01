"""Whole geocoding jobs: read addresses, geocode, publish; incremental and merge runs.

Every job writes with create-or-replace semantics or into run-keyed folders, so
rerunning a stopped job replaces its partial output instead of appending to it.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoframe.operators import geocode as gc
from geoframe.operators import gazetteer, lookup, replies
from geoframe.operators.exposure import exposure
from geoframe.operators.gazetteer import Gazetteer
from geoframe.operators.locations import best_locations
from geoframe.operators.records import apply_changes
from geoframe.operators.refresh import refresh
from geoframe.operators.residence import residence_periods
from geoframe.schema import RESULT_FIELDS
from geoframe.session import materialize, shuffled, workspace
from geoframe.sources import io

def _gaz(segments: DataFrame | Gazetteer) -> Gazetteer:
    return segments if isinstance(segments, Gazetteer) else Gazetteer.build(segments)


def csv_to_geocoded_csv(spark: SparkSession, src: str, dst: str, segments: DataFrame | Gazetteer) -> str:
    """Geocode every row of the address CSV ``src`` and publish one CSV file at ``dst``, input columns first."""
    with workspace(spark):
        return io.csv_export(gc.geocode(io.csv_scan(spark, src), _gaz(segments)), dst)


def csv_to_staging_table(spark: SparkSession, src: str, staging: str, path: str | None = None) -> DataFrame:
    """Create or replace the staging table ``staging`` with the text rows of the CSV ``src``."""
    return io.table_replace(io.csv_scan(spark, src), staging, path=path)


def table_to_geocoded_table(
    spark: SparkSession,
    src: str,
    dst: str,
    segments: DataFrame | Gazetteer,
    prefix: str = "",
    path: str | None = None,
) -> DataFrame:
    """Geocode the whole table ``src`` into the table ``dst`` (input columns first).

    ``dst`` is created or replaced, so a rerun after a stopped attempt leaves
    exactly the rows of one clean run. Refuses input that already has a result
    column name unless ``prefix`` is given.
    """
    if src == dst:
        raise ValueError("source and results table must differ")
    rows = io.table_scan(spark, src)
    with workspace(spark):
        return io.table_replace(gc.geocode(rows, _gaz(segments), prefix=prefix), dst, path=path)


def _content_key(df: DataFrame) -> str:
    """A short key that is equal for equal rows in any order."""
    h = F.xxhash64(*df.columns)
    return "{:x}".format(zlib.crc32(repr(tuple(df.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.pmod(h, F.lit(65_521)))).first())).encode()))


def resumable_geocode(
    spark: SparkSession, src: str, dst: str, segments: DataFrame | Gazetteer, parts: int = 4, prefix: str = "", path: str | None = None
) -> DataFrame:
    """``table_to_geocoded_table`` for long runs: a run that was stopped goes on where it ended.

    The distinct addresses are dealt into ``parts``, and the results of each are
    kept as a table of their own, ``<dst>_part_<key>_...``, which appears when it
    is complete. The key stands for the addresses and the street segments, so a
    rerun with equal input matches only what is missing, and other input starts
    anew. The part tables are dropped once ``dst`` is published.
    """
    if src == dst:
        raise ValueError("source and results table must differ")
    rows = io.table_scan(spark, src)
    gc.check_prefix(rows, prefix)
    streets = segments.segments if isinstance(segments, Gazetteer) else segments
    with workspace(spark):
        addresses = gc.address_dictionary(rows)
        key = "{}_{}_{}".format(_content_key(addresses.select("address")), _content_key(streets.select(*gazetteer.SEGMENT_COLUMNS)), parts)
        database, _, own_name = dst.rpartition(".")

        def finished() -> dict[int, str]:
            """The complete parts of this input by number."""
            begin = "{}_part_{}_".format(own_name, key).lower()
            names = [t.name for t in spark.catalog.listTables(database or None) if t.name.startswith(begin)]
            return {int(n.removeprefix(begin).split("_")[0]): "{}.{}".format(database, n) if database else n for n in names}

        missing = sorted(set(range(parts)) - set(finished()))
        if missing:
            gaz = _gaz(segments)
        for part in missing:
            with workspace(spark):
                share = addresses.filter(F.pmod(F.xxhash64("address"), F.lit(parts)) == part)
                gc.address_results(share, gaz).drop("rows").write.saveAsTable("{}_part_{}_{}_{}".format(dst, key, part, uuid.uuid4().hex))
        done = list(finished().values())
        results = reduce(DataFrame.unionByName, map(spark.table, done))
        published = io.table_replace(gc.with_results(rows, "address", addresses, results, prefix), dst, path=path)
        for name in done:
            spark.sql("DROP TABLE {}".format(name))
    return published


def csv_to_geocoded_table(
    spark: SparkSession,
    src: str,
    staging: str,
    dst: str,
    segments: DataFrame | Gazetteer,
    staging_path: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load the CSV ``src`` into the staging table, then geocode it into the results table.

    A rerun after a stop uses the parts that were finished (``resumable_geocode``).
    """
    csv_to_staging_table(spark, src, staging, staging_path)
    return resumable_geocode(spark, staging, dst, segments, path=path)


def batch_geocode_threshold_csv(
    spark: SparkSession, src: str, dst_dir: str, segments: DataFrame | Gazetteer, min_score: float = 0.5
) -> str:
    """One CSV with one thresholded row per input row, named after the threshold; returns its path."""
    name = "geocoded_min_score_{}.csv".format(str(min_score).replace(".", "_"))
    with workspace(spark):
        out = gc.geocode_threshold(io.csv_scan(spark, src), _gaz(segments), min_score)
        return io.csv_export(out, posixpath.join(dst_dir, name))


def lookup_udf_to_table(
    df: DataFrame, col: str, fn: Callable[[str], list], dst: str, path: str | None = None, keep=None
) -> DataFrame:
    """Apply the caller's lookup once per row and write one text row per candidate to ``dst``.

    ``keep`` names the input columns to write, all by default.
    """
    keep = keep or df.columns
    with_cands = lookup.lookup_udf(df, col, fn, "_cands")
    flat = replies.widen_results(replies.explode_results(with_cands, "_cands", pos="_pos", out="_c").drop("_pos"), "_c")
    return io.table_replace(flat.select(*keep, *RESULT_FIELDS), dst, path=path)


def lookup_json_udf_csv_to_csv(spark: SparkSession, src: str, col: str, fn: Callable[[str], str], dst: str, keep=None) -> str:
    """Read a CSV, call a JSON-returning lookup once per row, flatten the replies, publish one CSV.

    ``keep`` names the input columns to publish, all by default.
    """
    rows = io.csv_scan(spark, src)
    keep = keep or rows.columns
    with_cands = lookup.lookup_json_udf(rows, col, fn, "_cands")
    flat = replies.widen_results(replies.explode_results(with_cands, "_cands", pos="_pos", out="_c").drop("_pos"), "_c")
    return io.csv_export(flat.select(*keep, *RESULT_FIELDS), dst)


def lookup_partitions_to_table(
    df: DataFrame, col: str, fn: Callable[[str], list], dst: str, keep=None, path: str | None = None
) -> DataFrame:
    """Apply the caller's lookup per partition and write typed flat candidate rows to ``dst``."""
    return io.table_replace(lookup.lookup_partitions(df, col, fn, keep=keep), dst, path=path)


def publish_validated_gazetteer(
    segments: DataFrame, counties: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Validate the street segments and write the clean ones and the quarantined ones (with reasons).

    Both folders are replaced. Returns the per-segment validation rows.
    """
    checks = materialize(gazetteer.validate(segments, counties), "validation")
    clean, quarantine = gazetteer.split_valid(segments, checks)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return checks


# --- incremental runs -------------------------------------------------------

def _read_mark(spark: SparkSession, state_path: str) -> int | None:
    """The stored high mark in microseconds since 1970 UTC; None when no run has stored one."""
    if not io.path_exists(spark, state_path):
        return None
    return spark.read.schema("high_mark long").parquet(state_path).agg(F.max("high_mark")).first()[0]


def incremental_geocode(
    spark: SparkSession,
    rows: DataFrame,
    segments: DataFrame | Gazetteer,
    results_path: str,
    state_path: str,
    min_score: float = 0.5,
) -> int:
    """Geocode rows loaded after the stored high mark and add them to the results folder.

    Results of a run go to a folder keyed by the mark the run started from, and
    are replaced as a whole; only then is the new mark (the highest
    ``loaded_at`` processed) stored. A run that stopped before storing its mark
    is redone from the same mark into the same folder, so rows are neither lost
    nor doubled. Rows that arrive while a run reads are left to the next one. A
    run with no new rows changes nothing, and neither does one that cannot read
    its state. Rows need a ``loaded_at``. Returns the number of rows processed.
    """
    mark = _read_mark(spark, state_path)
    fresh = rows if mark is None else rows.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
    top, n = fresh.agg(F.unix_micros(F.max("loaded_at")), F.count("loaded_at")).first()
    if n == 0:
        return 0
    key = "start" if mark is None else str(mark)
    with workspace(spark):
        out = gc.geocode_threshold(fresh.filter(F.col("loaded_at") <= F.timestamp_micros(F.lit(top))), _gaz(segments), min_score)
        out.write.mode("overwrite").parquet(posixpath.join(results_path, "run_from={}".format(key)))
    spark.createDataFrame([(top,)], "high_mark long").write.mode("append").parquet(state_path)
    return n


# --- cache of geocoded normal forms ----------------------------------------

CACHE_FIELDS = ["street", "zip", "city", "state", "lat", "lon", "fips_county", "score", "prenum", "number",
                "precision"]


def upsert_geocode_cache(
    spark: SparkSession, rows: DataFrame, segments: DataFrame | Gazetteer, cache_path: str, min_score: float = 0.5
) -> DataFrame:
    """Add the normal forms of ``rows`` that the cache lacks; existing entries stay untouched.

    New entries go to a new folder under ``cache_path``; rerunning with the
    same rows adds nothing. Returns the whole cache.
    """
    known = io.path_exists(spark, cache_path)
    with workspace(spark):
        addresses = gc.address_dictionary(rows)
        if known:
            cached = spark.read.schema("norm string").parquet(cache_path)
            addresses = materialize(addresses.join(shuffled(cached), "norm", "left_anti"), "uncached")
        new = cache_entries_from(addresses, _gaz(segments), min_score)
        if not known or not new.isEmpty():
            new.write.mode("append").parquet(cache_path)
    return spark.read.schema(new.schema).parquet(cache_path)


def cache_entries_from(addresses: DataFrame, gaz: Gazetteer, min_score: float = 0.5) -> DataFrame:
    """``norm``, the chosen candidate's fields (lat and lon kept) and status, per distinct normal form."""
    best = gc.choose_one(gc.best_candidates(addresses, gaz))
    norms = addresses.filter(F.col("norm").isNotNull()).select("norm").distinct()
    j = norms.join(shuffled(best), "norm", "left")
    status = (
        F.when(F.col("precision").isNull(), "no_match")
        .when(F.col("score") >= F.lit(min_score), "geocoded")
        .otherwise("below_threshold")
    )
    return j.select("norm", *CACHE_FIELDS, status.alias("status"))


# --- one row per record, merged from the change feed -----------------------

GEOCODED_ID_COLUMNS = ["id", "address", *RESULT_FIELDS, "status"]


def geocode_current(rows: DataFrame, gaz: Gazetteer, min_score: float = 0.5) -> DataFrame:
    """Thresholded geocode of ``(id, address)`` rows: id, address, result fields, status."""
    return gc.geocode_threshold(rows.select("id", "address"), gaz, min_score).select(*GEOCODED_ID_COLUMNS)


def merge_changed_ids(
    geocoded: DataFrame, current: DataFrame, segments: DataFrame | Gazetteer, min_score: float = 0.5
) -> DataFrame:
    """The one-row-per-id table after merging ``current`` addresses (``id, address``).

    Only ids that are new or whose address text changed are geocoded again;
    unchanged ids keep their row and ids missing from ``current`` (deleted) are
    dropped.
    """
    gaz = _gaz(segments)
    old = geocoded.select(F.col("id").alias("_id"), F.col("address").alias("_old"))
    cur = current.select("id", "address")
    j = cur.join(shuffled(old), cur["id"] == old["_id"], "left")
    changed = j.filter(F.col("_id").isNull() | ~F.col("address").eqNullSafe(F.col("_old"))).select("id", "address")
    same = j.filter(F.col("_id").isNotNull() & F.col("address").eqNullSafe(F.col("_old"))).select("id")
    kept = geocoded.join(shuffled(same), "id", "left_semi")
    return kept.select(*GEOCODED_ID_COLUMNS).unionByName(geocode_current(changed, gaz, min_score))


def current_addresses(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``(id, address)`` after merging the change feed into the submitted rows."""
    return apply_changes(rows, changes).select("id", "address")


# --- published tables --------------------------------------------------------

def csv_to_published_table(
    spark: SparkSession,
    src: str,
    dst: str,
    segments: DataFrame | Gazetteer,
    col: str = "address",
    prefix: str = "",
    path: str | None = None,
) -> DataFrame:
    """Geocode the column ``col`` of a CSV and publish every CSV column with the result fields as table ``dst``.

    Readers see the old table until all new rows are written. A CSV column
    named like a result field is an error unless ``prefix`` tells them apart.
    """
    with workspace(spark):
        return io.table_replace(gc.geocode(io.csv_scan(spark, src), _gaz(segments), col=col, prefix=prefix), dst, path=path)


def publish_best_locations(
    rows: DataFrame, lookups: DataFrame, segments: DataFrame | Gazetteer, dst: str, path: str | None = None
) -> DataFrame:
    """Create or replace ``dst`` with one location per row, from the outside lookup or this library's geocode."""
    with workspace(rows.sparkSession):
        return io.table_replace(best_locations(rows, lookups, _gaz(segments)), dst, path=path)


def geocoded_periods(rows: DataFrame, changes: DataFrame, segments: DataFrame | Gazetteer, min_score: float = 0.5) -> DataFrame:
    """Each record's stays with the place, precision and status of their address."""
    periods = materialize(residence_periods(rows, changes), "periods")
    return gc.geocode_threshold(periods, _gaz(segments), min_score).select(
        *periods.columns, "zip", "lat", "lon", "fips_county", "precision", "status"
    )


def publish_residence_history(
    rows: DataFrame, changes: DataFrame, segments: DataFrame | Gazetteer, dst: str, path: str | None = None
) -> DataFrame:
    """Create or replace ``dst`` with the geocoded address history of every record."""
    with workspace(rows.sparkSession):
        return io.table_replace(geocoded_periods(rows, changes, segments), dst, path=path)


def publish_exposure(
    rows: DataFrame, changes: DataFrame, segments: DataFrame | Gazetteer, stations: DataFrame, readings: DataFrame, dst: str, path: str | None = None
) -> DataFrame:
    """Create or replace ``dst`` with each record's exposure to what the nearest stations measured, over its address history."""
    with workspace(rows.sparkSession):
        lived = geocoded_periods(rows, changes, segments).filter(F.col("status") == "geocoded")
        return io.table_replace(exposure(lived, stations, readings), dst, path=path)


def refresh_published_table(
    spark: SparkSession, name: str, old: DataFrame, new: DataFrame, min_score: float = 0.5, path: str | None = None
) -> DataFrame:
    """Bring the thresholded geocodes in table ``name`` from street release ``old`` to ``new``.

    Only addresses that the differences can affect are geocoded. The table is
    replaced once all rows are written, so a failed refresh changes nothing.
    """
    with workspace(spark):
        return io.table_replace(refresh(io.table_scan(spark, name), old, new, min_score), name, path=path)
