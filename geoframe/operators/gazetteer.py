"""The street-range table (gazetteer) and the lookup tables derived from it.

The caller supplies one row per straight street segment:
``segment_id, street, zip, city, state, fips_county, prenum, from_number,
to_number, from_lat, from_lon, to_lat, to_lon``. Ranges may descend; when both
ends share parity the segment covers that side of the street only.

Centres are computed in integer micro-degrees, so they do not depend on row
order, and every grouping is an ordinary partial (map-side) aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoframe.functions.fuzzy import deletion_variants
from geoframe.functions.geo import centre, micro
from geoframe.functions.text import normalize
from geoframe.operators.graph import connected_components, with_component_size
from geoframe.session import materialize

SEGMENT_COLUMNS = (
    "segment_id", "street", "zip", "city", "state", "fips_county", "prenum",
    "from_number", "to_number", "from_lat", "from_lon", "to_lat", "to_lon",
)


def prenum_key(col: Column) -> Column:
    """Comparable form of a house-number prefix: NULL and empty are equal, case ignored."""
    return F.coalesce(F.upper(F.trim(col)), F.lit(""))


def prepare_segments(segments: DataFrame) -> DataFrame:
    """Segments with normalised street and city and micro-degree end points."""
    return segments.select(
        *SEGMENT_COLUMNS,
        normalize(F.col("street")).alias("street_norm"),
        normalize(F.col("city")).alias("city_norm"),
        prenum_key(F.col("prenum")).alias("prenum_key"),
        micro("from_lat").alias("from_lat_u"),
        micro("from_lon").alias("from_lon_u"),
        micro("to_lat").alias("to_lat_u"),
        micro("to_lon").alias("to_lon_u"),
    )


def segment_sums(prepared: DataFrame) -> DataFrame:
    """What each segment adds to the centres of its street, ZIP and city.

    ``segments, lat_sum, lon_sum`` are added up and ``first`` (the fields of the
    lowest segment_id) is a minimum, so rows may be merged in any order and
    grouping.
    """
    return prepared.select(
        "zip", "street_norm", "city_norm", "state",
        F.lit(1).cast("long").alias("segments"),
        (F.col("from_lat_u") + F.col("to_lat_u")).alias("lat_sum"),
        (F.col("from_lon_u") + F.col("to_lon_u")).alias("lon_sum"),
        F.struct("segment_id", "street", "city", "state", "fips_county", "city_norm").alias("first"),
    )


def merge_sums(sums: DataFrame, *keys: str, more: tuple[Column, ...] = ()) -> DataFrame:
    """``sums`` merged to one row per combination of ``keys``."""
    added = [F.sum(c).alias(c) for c in ("segments", "lat_sum", "lon_sum")]
    return sums.groupBy(*keys).agg(*added, F.min("first").alias("first"), *more)


def _centre_columns() -> list[Column]:
    return [centre(F.col("lat_sum"), F.col("segments")).alias("lat"), centre(F.col("lon_sum"), F.col("segments")).alias("lon"), F.col("segments")]


def street_centres(sums: DataFrame) -> DataFrame:
    """One row per (zip, normalised street) with its centre and first segment's fields."""
    return merge_sums(sums, "zip", "street_norm").select(
        "zip", "street_norm", "first.street", "first.city", "first.state", "first.fips_county", *_centre_columns(),
        F.col("first.segment_id").alias("first_segment_id"), "first.city_norm",
    )


def zip_centres(sums: DataFrame) -> DataFrame:
    """One row per ZIP with its centre and its lowest segment's place fields."""
    return merge_sums(sums, "zip").select("zip", "first.city", "first.city_norm", "first.state", "first.fips_county", *_centre_columns())


def city_centres(sums: DataFrame) -> DataFrame:
    """One row per (normalised city, state) with its centre and ZIP count."""
    merged = merge_sums(sums, "city_norm", "state", more=(F.count_distinct("zip").alias("zips"),))
    return merged.select("city_norm", "state", "first.city", "first.fips_county", *_centre_columns(), "zips")


def city_zips(sums: DataFrame) -> DataFrame:
    """Distinct (normalised city, state, zip): the ZIPs a city spans."""
    return sums.select("city_norm", "state", "zip").distinct()


def street_variants(streets: DataFrame, max_edits: int) -> DataFrame:
    """``zip, variant, street_norm``: every street under all strings left by deleting up to ``max_edits`` characters."""
    return streets.select("zip", F.explode(deletion_variants("street_norm", max_edits)).alias("variant"), "street_norm")


SMALLEST_BLOCK = 7  # house numbers are looked up in blocks of 2^7 and more


def range_level(low: Column, high: Column, smallest: int = SMALLEST_BLOCK) -> Column:
    """The block size, as a power of two, at which a range of house numbers touches two blocks at most."""
    return F.greatest(F.lit(smallest), F.length(F.bin(high - low)))


def touched_blocks(low: str, high: str, level: str) -> Column:
    """The one or two blocks of size 2^``level`` that hold the columns ``low`` and ``high``."""
    return F.expr("array_distinct(array(shiftright({0}, {2}), shiftright({1}, {2})))".format(low, high, level))


def _levels(ranges: DataFrame) -> list[int]:
    """The levels that occur, at most one per binary digit of a house number."""
    return sorted(r[0] for r in ranges.select("level").distinct().collect())


@dataclass
class Gazetteer:
    """Prepared segments and the street, ZIP and city tables built from them."""

    segments: DataFrame
    streets: DataFrame
    zips: DataFrame
    cities: DataFrame
    city_zips: DataFrame
    variants: DataFrame | None = None  # stored index of misspelt street names (``gazetteer_store``)

    @classmethod
    def build(cls, segments: DataFrame) -> "Gazetteer":
        """Prepare the segments and derive the lookup tables from them, each written once.

        They feed several branches of a geocode plan and every micro-batch of a
        stream; writing them to the shared checkpoint folder keeps those plans small and lets a
        lost executor resume from the written copy.
        """
        prepared = materialize(prepare_segments(segments), "segments")
        sums = segment_sums(prepared)
        return cls(
            segments=prepared,
            streets=materialize(street_centres(sums), "streets"),
            zips=materialize(zip_centres(sums), "zips"),
            cities=materialize(city_centres(sums), "cities"),
            city_zips=materialize(city_zips(sums), "city_zips"),
        )

    @cached_property
    def number_ranges(self) -> tuple[DataFrame, list[int]]:
        """Segments with house numbers, as ``low, high, level``, and the levels that occur."""
        low, high = F.least("from_number", "to_number").cast("long"), F.greatest("from_number", "to_number").cast("long")
        ranges = self.segments.filter(F.col("from_number").isNotNull() & F.col("to_number").isNotNull())
        ranges = ranges.withColumns({"low": low, "high": high, "level": range_level(low, high)})
        return ranges, _levels(ranges)


def zip_crosswalk(segments: DataFrame) -> DataFrame:
    """Per ZIP: the cities, states and counties it spans, its main county and segment count."""
    per_county = segments.groupBy("zip", "fips_county").agg(F.count(F.lit(1)).alias("n"))
    main = per_county.groupBy("zip").agg(
        # most segments first, ties to the smallest code: maximise (n, -code order)
        F.min_by(F.col("fips_county"), F.struct((-F.col("n")).alias("neg_n"), F.col("fips_county"))).alias(
            "main_county"
        )
    )
    sets = segments.groupBy("zip").agg(
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.array_sort(F.collect_set("fips_county")).alias("counties"),
        F.count(F.lit(1)).alias("segments"),
    )
    return sets.join(main, "zip").select("zip", "cities", "states", "counties", "main_county", "segments")


def validate(segments: DataFrame, counties: DataFrame) -> DataFrame:
    """One row per segment: ``segment_id, valid, reasons`` (reasons sorted, empty when valid).

    The duplicate check is an aggregation over the full content key (NULL equal
    to NULL), not a self-join: a segment is a duplicate when a smaller
    segment_id carries the same content.
    """
    content = ["street", "zip", "city", "state", "fips_county", "prenum", "from_number", "to_number",
               "from_lat", "from_lon", "to_lat", "to_lon"]
    keyed = segments.select(*SEGMENT_COLUMNS, F.struct(*content).alias("_content"))
    first = keyed.groupBy("_content").agg(F.min("segment_id").alias("_first_id"))
    known = counties.select(F.col("fips_county").alias("_known")).distinct()
    joined = (
        keyed.join(first, ["_content"], "left")
        .join(known, F.col("fips_county") == F.col("_known"), "left")
    )

    def bad_coord(c: str, limit: float) -> Column:
        return F.isnan(F.col(c)) | (F.col(c) < -limit) | (F.col(c) > limit)

    five_digits = F.col("fips_county").rlike(r"^[0-9]{5}$")
    checks = [
        ("bad_coordinates", bad_coord("from_lat", 90) | bad_coord("to_lat", 90)
         | bad_coord("from_lon", 180) | bad_coord("to_lon", 180)),
        ("bad_fips", ~F.coalesce(five_digits, F.lit(False))),
        ("bad_state", ~F.coalesce(F.col("state").rlike(r"^[A-Z]{2}$"), F.lit(False))),
        ("bad_zip", ~F.coalesce(F.col("zip").rlike(r"^[0-9]{5}$"), F.lit(False))),
        ("duplicate", F.col("_first_id") < F.col("segment_id")),
        ("no_numbers", F.col("from_number").isNull() | F.col("to_number").isNull()),
        ("unknown_county", F.coalesce(five_digits, F.lit(False)) & F.col("_known").isNull()),
        ("zero_length", (F.col("from_lat") == F.col("to_lat")) & (F.col("from_lon") == F.col("to_lon"))),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    out = joined.select("segment_id", F.array_sort(reasons).alias("reasons"))
    return out.select("segment_id", (F.size("reasons") == 0).alias("valid"), "reasons")


def overlaps(segments: DataFrame, block: int = 2**SMALLEST_BLOCK) -> DataFrame:
    """Pairs of segments of one (zip, street, prenum) whose ranges claim a common house number.

    A range join done as an equi-join on blocks of numbers. Each segment is at
    home in the one or two blocks, of a size that suits its range, that hold it,
    and visits the blocks of all larger sizes that occur. A pair meets where the
    longer range is at home and is reported from the block holding the first
    shared number, so each pair appears once without a global distinct. ``block``
    is the smallest size, rounded down to a power of two; results don't depend on it.
    """
    low, high = F.least("from_number", "to_number").cast("long"), F.greatest("from_number", "to_number").cast("long")
    one_side = F.pmod("from_number", F.lit(2)) == F.pmod("to_number", F.lit(2))
    s = prepare_segments(segments).filter(F.col("from_number").isNotNull() & F.col("to_number").isNotNull()).select(
        "segment_id", "zip", "street_norm", "prenum_key", low.alias("lo"), high.alias("hi"),
        range_level(low, high, block.bit_length() - 1).alias("level"),
        # parity of both ends when they share it, else NULL (every number)
        F.when(one_side, F.pmod("from_number", F.lit(2))).alias("par"),
    )
    larger = F.filter(F.array(*map(F.lit, _levels(s) or [0])), lambda x: x >= F.col("level"))
    home = s.withColumn("blk", F.explode(touched_blocks("lo", "hi", "level")))
    visits = s.withColumn("at", F.explode(larger)).withColumn("blk", F.explode(touched_blocks("lo", "hi", "at")))
    a = visits.select(*[F.col(c).alias(c + "_a") for c in visits.columns])
    b = home.select(*[F.col(c).alias(c + "_b") for c in home.columns])
    pairs = a.join(
        b,
        (F.col("zip_a") == F.col("zip_b"))
        & (F.col("street_norm_a") == F.col("street_norm_b"))
        & (F.col("prenum_key_a") == F.col("prenum_key_b"))
        & (F.col("at_a") == F.col("level_b"))
        & (F.col("blk_a") == F.col("blk_b"))
        & ((F.col("level_a") < F.col("level_b")) | (F.col("segment_id_a") < F.col("segment_id_b"))),
    )
    lo = F.greatest("lo_a", "lo_b")
    hi = F.least("hi_a", "hi_b")
    par = F.coalesce(F.col("par_a"), F.col("par_b"))
    clash = F.col("par_a").isNotNull() & F.col("par_b").isNotNull() & (F.col("par_a") != F.col("par_b"))
    first = F.when(par.isNull(), lo).otherwise(lo + F.pmod(par - lo, F.lit(2)))
    last = F.when(par.isNull(), hi).otherwise(hi - F.pmod(hi - par, F.lit(2)))
    out = pairs.filter(~clash).select(
        F.least("segment_id_a", "segment_id_b").alias("segment_a"),
        F.greatest("segment_id_a", "segment_id_b").alias("segment_b"),
        F.col("zip_a").alias("zip"),
        F.col("street_norm_a").alias("street_norm"),
        first.alias("first_shared"),
        last.alias("last_shared"),
        F.col("blk_b").alias("_blk"),
        F.col("level_b").alias("_level"),
    )
    return out.filter(
        (F.col("first_shared") <= F.col("last_shared")) & (F.col("_blk") == F.expr("shiftright(first_shared, _level)"))
    ).select("segment_a", "segment_b", "zip", "street_norm", F.col("first_shared").cast("int").alias("first_shared"), F.col("last_shared").cast("int").alias("last_shared"))


def coverage_gaps(segments: DataFrame) -> DataFrame:
    """House numbers that no segment of a street covers, as ranges of its odd and its even side.

    Only numbers between the smallest and largest covered one of a side count.
    Returns ``zip, street_norm, prenum, side, first_missing, last_missing, missing``.
    """
    low = F.least("from_number", "to_number").cast("long")
    high = F.greatest("from_number", "to_number").cast("long")
    one_side = F.pmod(low, F.lit(2)) == F.pmod(high, F.lit(2))
    sides = F.when(one_side, F.array(F.pmod(low, F.lit(2)))).otherwise(F.array(F.lit(0).cast("long"), F.lit(1).cast("long")))
    street = ("zip", "street_norm", "prenum", "odd")
    covered = (
        segments.filter(F.col("from_number").isNotNull() & F.col("to_number").isNotNull())
        .select(
            "zip", normalize(F.col("street")).alias("street_norm"), F.nullif(F.upper("prenum"), F.lit("")).alias("prenum"),
            low.alias("low"), high.alias("high"), F.explode(sides).alias("odd"),
        )
        .filter(F.col("street_norm").isNotNull())
        # the first and last number of the side itself
        .select(*street, (F.col("low") + F.pmod(F.col("low") - F.col("odd"), F.lit(2))).alias("low"),
                (F.col("high") - F.pmod(F.col("high") - F.col("odd"), F.lit(2))).alias("high"))
        .groupBy(*street, "low").agg(F.max("high").alias("high"))
    )
    before = Window.partitionBy(*street).orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    first, last = F.max("high").over(before) + 2, F.col("low") - 2
    gaps = covered.select(*street, first.alias("first"), last.alias("last")).filter(F.col("first") <= F.col("last"))
    return gaps.select(
        "zip", "street_norm", "prenum", F.when(F.col("odd") == 1, "odd").otherwise("even").alias("side"),
        F.col("first").cast("int").alias("first_missing"), F.col("last").cast("int").alias("last_missing"),
        F.expr("(last - first) div 2 + 1").alias("missing"),
    )


def street_near_duplicates(segments: DataFrame, max_edits: int = 2) -> DataFrame:
    """Street names of one ZIP within 1..``max_edits`` edits: ``zip, street_a, street_b, edits``.

    Pairs are proposed by an equi-join on (zip, deletion variant), never by
    comparing all streets of a ZIP with each other.
    """
    names = segments.select("zip", normalize(F.col("street")).alias("s")).filter(F.col("s").isNotNull()).distinct()
    names = materialize(names, "street_names")
    v = names.select("zip", "s", F.explode(deletion_variants("s", max_edits)).alias("v"))
    a = v.select("zip", F.col("s").alias("street_a"), "v")
    b = v.select("zip", F.col("s").alias("street_b"), "v")
    pairs = a.join(b, ["zip", "v"]).filter(F.col("street_a") < F.col("street_b")).select(
        "zip", "street_a", "street_b"
    ).distinct()
    scored = pairs.withColumn("edits", F.levenshtein("street_a", "street_b", max_edits))
    return scored.filter(F.col("edits").between(1, max_edits))


def street_chains(segments: DataFrame) -> DataFrame:
    """Segments linked into chains of one named street: ``segment_id, zip, street_norm, chain_id, chain_size``.

    Two segments of equal (zip, normalised street) link when they share an end
    point in integer micro-degrees. Segments meeting at a point are linked to
    the smallest segment there (a star, not all pairs), then connected
    components give the chains.
    """
    prepared = prepare_segments(segments).select(
        "segment_id", "zip", "street_norm", "from_lat_u", "from_lon_u", "to_lat_u", "to_lon_u"
    )
    prepared = materialize(prepared, "chain_segments")
    ends = prepared.select(
        "segment_id", "zip", "street_norm",
        F.explode(F.array(
            F.struct(F.col("from_lat_u").alias("la"), F.col("from_lon_u").alias("lo")),
            F.struct(F.col("to_lat_u").alias("la"), F.col("to_lon_u").alias("lo")),
        )).alias("p"),
    ).select("segment_id", "zip", "street_norm", "p.la", "p.lo")
    hub = ends.groupBy("zip", "street_norm", "la", "lo").agg(F.min("segment_id").alias("hub"))
    edges = ends.join(hub, ["zip", "street_norm", "la", "lo"]).select(
        F.col("segment_id").alias("src"), F.col("hub").alias("dst")
    )
    comps = connected_components(prepared.select(F.col("segment_id").alias("node")), edges)
    sized = with_component_size(comps)
    return prepared.join(sized, prepared["segment_id"] == sized["node"]).select(
        "segment_id", "zip", "street_norm", F.col("component").alias("chain_id"), F.col("size").alias("chain_size")
    )


def split_valid(segments: DataFrame, checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean segments, quarantined segments with ``reasons``) from ``validate`` output."""
    tagged = segments.join(checks, "segment_id")
    clean = tagged.filter(F.col("valid")).select(*segments.columns)
    quarantine = tagged.filter(~F.col("valid")).select(*segments.columns, "reasons")
    return clean, quarantine
