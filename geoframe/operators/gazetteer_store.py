"""A gazetteer kept in the catalog, with an index of misspelt street names.

Building the lookup tables takes every street segment, and finding near names
needs every street under all its deletion variants. A stored gazetteer has both
done: jobs read it, and a new release of the street database changes only the
entries that it touches.

The gazetteer ``name`` is one small catalog table that lists its parts, each a
table of its own. New parts are written first and then listed in one catalog
step, so readers see one release or the other, never a mixture, and a failed
update leaves the stored one as it was.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoframe.operators import gazetteer as gz
from geoframe.session import workspace
from geoframe.sources.io import table_replace

INDEXED_EDITS = 2
SUM_KEYS = ["zip", "street_norm", "city_norm", "state"]
STREET_KEYS = ["zip", "street_norm"]


def _area() -> Column:
    """The first two digits of the ZIP, by which the index is stored."""
    return F.substring("zip", 1, 2).alias("area")


def variants_near(variants: DataFrame, addresses: DataFrame) -> DataFrame:
    """The part of a stored index for the areas of ``addresses(zip, ...)``; a hundred areas cover all ZIPs."""
    areas = [r[0] for r in addresses.select(_area()).distinct().collect()]
    return variants.filter(F.col("area").isin(areas)).drop("area")


def _equal(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in keys])


def _indexed(streets: DataFrame) -> DataFrame:
    return gz.street_variants(streets.filter(F.col("street_norm").isNotNull()), INDEXED_EDITS).select("*", _area())


def _parts(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["part"]: r["stored_as"] for r in spark.table(name).collect()}


class _Writer:
    """Writes the parts of one release and lists them when all are there."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.key, self.parts = spark, name, uuid.uuid4().hex, {}

    def write(self, part: str, rows: DataFrame) -> DataFrame:
        self.parts[part] = table = "{}_{}_{}".format(self.name, part, self.key)
        if part == "variants":
            rows.repartition("area").sortWithinPartitions("zip", "variant").write.partitionBy("area").saveAsTable(table)
        else:
            rows.write.saveAsTable(table)
        return self.spark.table(table)

    def drop(self, parts: dict[str, str]) -> None:
        for table in parts.values():
            self.spark.sql("DROP TABLE IF EXISTS {}".format(table))

    def publish(self) -> None:
        earlier = _parts(self.spark, self.name) if self.spark.catalog.tableExists(self.name) else {}
        table_replace(self.spark.createDataFrame(list(self.parts.items()), "part string, stored_as string").coalesce(1), self.name)
        self.drop(earlier)


def store_gazetteer(segments: DataFrame, name: str) -> gz.Gazetteer:
    """Build the gazetteer of ``segments`` and store it under ``name``, replacing an earlier one."""
    spark = segments.sparkSession
    writer = _Writer(spark, name)
    try:
        prepared = writer.write("segments", gz.prepare_segments(segments))
        sums = writer.write("sums", gz.merge_sums(gz.segment_sums(prepared), *SUM_KEYS))
        streets = writer.write("streets", gz.street_centres(sums))
        writer.write("zips", gz.zip_centres(sums))
        writer.write("cities", gz.city_centres(sums))
        writer.write("variants", _indexed(streets))
        writer.publish()
    except Exception:
        writer.drop(writer.parts)
        raise
    return load_gazetteer(spark, name)


def load_gazetteer(spark: SparkSession, name: str) -> gz.Gazetteer:
    """The stored gazetteer ``name``, ready for geocoding."""
    parts = {part: spark.table(table) for part, table in _parts(spark, name).items()}
    return gz.Gazetteer(parts["segments"], parts["streets"], parts["zips"], parts["cities"], gz.city_zips(parts["sums"]), parts["variants"])


def update_gazetteer(segments: DataFrame, name: str) -> gz.Gazetteer:
    """Bring the stored gazetteer ``name`` to the release ``segments``.

    Segments are compared with the stored ones. Sums are taken anew only for
    streets with a difference, centres only for the streets, ZIPs and cities
    that hold one, and index entries only for new names. Everything else is
    copied.
    """
    spark = segments.sparkSession
    stored = {part: spark.table(table) for part, table in _parts(spark, name).items()}
    writer = _Writer(spark, name)
    try:
        with workspace(spark) as own:
            new = writer.write("segments", gz.prepare_segments(segments))
            columns = stored["segments"].columns
            both = stored["segments"].withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
            differing = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter(F.col("_n") != 0)
            touched = own.write(differing.select(*SUM_KEYS).distinct(), "touched")

            def updated(part: str, keys: list[str], rebuilt: DataFrame) -> DataFrame:
                """Stored entries without a touched key, and the ``rebuilt`` ones."""
                changed = touched.select(*keys).distinct()
                kept = stored[part].join(changed, _equal(stored[part], changed, keys), "left_anti")
                return writer.write(part, kept.unionByName(rebuilt))

            def with_touched(table: DataFrame, keys: list[str]) -> DataFrame:
                changed = touched.select(*keys).distinct()
                return table.join(changed, _equal(table, changed, keys), "left_semi")

            sums = updated("sums", SUM_KEYS, gz.merge_sums(gz.segment_sums(with_touched(new, SUM_KEYS)), *SUM_KEYS))
            streets = updated("streets", STREET_KEYS, gz.street_centres(with_touched(sums, STREET_KEYS)))
            zips = updated("zips", ["zip"], gz.zip_centres(with_touched(sums, ["zip"])))
            cities = updated("cities", ["city_norm", "state"], gz.city_centres(with_touched(sums, ["city_norm", "state"])))

            before, after = stored["streets"].select(*STREET_KEYS), streets.select(*STREET_KEYS)
            gone = before.join(after, STREET_KEYS, "left_anti")
            added = after.join(before, STREET_KEYS, "left_anti")
            writer.write("variants", stored["variants"].join(gone, STREET_KEYS, "left_anti").unionByName(_indexed(added)))
            writer.write("changes", _entries(stored, {"streets": streets, "zips": zips, "cities": cities}))
        writer.publish()
    except Exception:
        writer.drop(writer.parts)
        raise
    return load_gazetteer(spark, name)


def _entries(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    values = ["city", "state", "fips_county", "lat", "lon", "segments"]
    found = []
    for level, part, keys in (("street", "streets", STREET_KEYS), ("zip", "zips", ["zip"]), ("city", "cities", ["city_norm", "state"])):
        old = before[part].select(*[F.col(k).alias("_" + k) for k in keys], F.struct(*values).alias("_old"))
        joined = after[part].join(old, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col("_" + k)) for k in keys]), "left")
        same = F.struct(*values).eqNullSafe(F.col("_old"))
        change = F.when(F.col("_old").isNull(), "added").when(same, "unchanged").otherwise("changed")
        places = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in STREET_KEYS]
        found.append(joined.select(F.lit(level).alias("level"), *places, *values, change.alias("change")))
    return reduce(DataFrame.unionAll, found)


def release_changes(spark: SparkSession, name: str) -> DataFrame:
    """Every street, ZIP and city entry of a stored gazetteer and what its last update did to it.

    Columns ``level, zip, street_norm, city, state, fips_county, lat, lon,
    segments, change``; ``zip`` is null for cities and ``street_norm`` for all
    but streets. ``change`` is ``added``, ``changed`` or ``unchanged``.
    """
    return spark.table(_parts(spark, name)["changes"])
