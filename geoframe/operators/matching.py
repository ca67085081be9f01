"""Matching parsed addresses to the gazetteer and scoring the candidates.

All functions work on *distinct* normalised addresses (one row per ``norm``,
with parsed parts ``p_prenum, p_number, p_street, p_city, p_state, p_zip``), so
a hot address that recurs in a third of all rows is matched once. Every join
has an equality key (ZIP, street, deletion variant or number block); there is
no cross join and no comparison of all streets of a ZIP with all addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from geoframe.functions.fuzzy import deletion_variants
from geoframe.functions.geo import degrees, round_ratio
from geoframe.operators.gazetteer import Gazetteer, street_variants, touched_blocks
from geoframe.operators.gazetteer_store import INDEXED_EDITS, variants_near
from geoframe.session import materialize, shuffled

# Parsed parts carried along with matches and candidates, so later steps need no join back.
CARRIED = ("p_street", "p_number", "p_prenum", "p_zip", "p_city", "p_state")

CANDIDATE_COLUMNS = (
    "norm", "segment_id", "street", "zip", "city", "state", "fips_county",
    "lat", "lon", "prenum", "number", "precision",
)


def locality(parsed: DataFrame, gaz: Gazetteer, keep=("norm",)) -> DataFrame:
    """``keep`` columns of each address with each ZIP it is matched in (``zip``).

    The parsed ZIP when the gazetteer has it; otherwise every ZIP of the parsed
    city, restricted to the parsed state when one was given.
    """
    known_zip = gaz.zips.select(F.col("zip").alias("_kzip"))
    tagged = parsed.join(known_zip, F.col("p_zip") == F.col("_kzip"), "left")
    by_zip = tagged.filter(F.col("_kzip").isNotNull()).select(*keep, F.col("_kzip").alias("zip"))
    cz = gaz.city_zips.select(
        F.col("city_norm").alias("_ccity"), F.col("state").alias("_cstate"), F.col("zip").alias("_czip")
    )
    by_city = (
        tagged.filter(F.col("_kzip").isNull() & F.col("p_city").isNotNull())
        .join(
            cz,
            (F.col("p_city") == F.col("_ccity")) & (F.col("p_state").isNull() | (F.col("p_state") == F.col("_cstate"))),
        )
        .select(*keep, F.col("_czip").alias("zip"))
        .distinct()
    )
    return by_zip.unionByName(by_city)


def street_match(parsed: DataFrame, gaz: Gazetteer, max_edits: int = 2) -> DataFrame:
    """Closest street names of each address in its locality: ``norm, zip, street_norm, edits``.

    Exact names come from one left equi-join on (zip, street), which also
    tells, per address, whether any locality ZIP has the exact name. Only
    addresses without one go on to the fuzzy step, which joins deletion
    variants (an exact blocking key for edit distance) and keeps the pairs at
    the address's smallest distance.
    """
    loc = locality(parsed.filter(F.col("p_street").isNotNull()), gaz, keep=("norm", *CARRIED))
    streets = gaz.streets.select(F.col("zip").alias("_szip"), F.col("street_norm").alias("_sname"))
    flagged = loc.join(
        shuffled(streets), (F.col("zip") == F.col("_szip")) & (F.col("p_street") == F.col("_sname")), "left"
    ).select("norm", "zip", *CARRIED, F.col("_sname").isNotNull().alias("_exact"))
    flagged = flagged.withColumn("_any", F.max("_exact").over(Window.partitionBy("norm")))
    exact = flagged.filter(F.col("_exact")).select(
        "norm", "zip", F.col("p_street").alias("street_norm"), F.lit(0).alias("edits"), *CARRIED
    )
    if max_edits <= 0:
        return exact

    pending = flagged.filter(~F.col("_any")).select("norm", "zip", *CARRIED)
    # Streets cannot be within max_edits of a text whose length differs by more.
    bounds = gaz.streets.groupBy("zip").agg(
        F.min(F.length("street_norm")).alias("_minlen"), F.max(F.length("street_norm")).alias("_maxlen")
    )
    pending = pending.join(bounds, "zip").filter(
        F.length("p_street").between(F.col("_minlen") - max_edits, F.col("_maxlen") + max_edits)
    )
    if gaz.variants is not None and max_edits <= INDEXED_EDITS:
        pending = materialize(pending, "pending")
        right = variants_near(gaz.variants, pending)
    else:
        right = shuffled(street_variants(gaz.streets, max_edits))
    left = pending.select("norm", "zip", *CARRIED, F.explode(deletion_variants("p_street", max_edits)).alias("variant"))
    proposed = left.join(right, ["zip", "variant"]).select("norm", "zip", *CARRIED, "street_norm").dropDuplicates(
        ["norm", "zip", "street_norm"]
    )
    scored = proposed.select(
        "norm", "zip", "street_norm", F.levenshtein("p_street", "street_norm", max_edits).alias("edits"), *CARRIED
    ).filter(F.col("edits").between(0, max_edits))
    best = scored.withColumn("_best", F.min("edits").over(Window.partitionBy("norm")))
    fuzzy = best.filter(F.col("edits") == F.col("_best")).drop("_best")
    return exact.unionByName(fuzzy)


def _house_number(col: str) -> Column:
    return F.col(col).try_cast("long")


def range_interpolate(parsed: DataFrame, matches: DataFrame, gaz: Gazetteer) -> DataFrame:
    """Place each matched street's address on the segment holding its number.

    A hit needs both segment numbers, the number within them, the parity of
    both ends when they share it, and an equal prefix (NULL, empty and absent
    equal). A matched street with no hit gives one row at the street centre
    with precision ``street``. The segment lookup is a range join done as an
    equi-join on ``(zip, street_norm, number block)``, where long ranges have
    larger blocks, so that no range takes more than two rows.
    """
    if "p_number" not in matches.columns:
        matches = matches.join(shuffled(parsed.select("norm", *CARRIED)), "norm")
    m = matches.withColumn("_n", _house_number("p_number"))
    ranges, levels = gaz.number_ranges
    seg_s = ranges.select(
        F.col("zip").alias("_szip"), F.col("street_norm").alias("_sstreet"), F.col("level").alias("_slevel"),
        F.explode(touched_blocks("low", "high", "level")).alias("_sblk"),
        "segment_id", "street", "city",
        "city_norm", "state", "fips_county", "prenum_key", "from_number", "to_number",
        "from_lat_u", "from_lon_u", "to_lat_u", "to_lon_u",
    )
    # an address looks into one block of each size that occurs, nearly always one
    mm = m.filter(F.col("_n").isNotNull()).withColumn("_level", F.explode(F.array(*map(F.lit, levels or [0]))))
    mm = mm.withColumn("_blk", F.expr("shiftright(_n, _level)"))
    n = F.col("_n")
    fn, tn = F.col("from_number").cast("long"), F.col("to_number").cast("long")
    same_parity = F.pmod(fn, F.lit(2)) == F.pmod(tn, F.lit(2))
    hit_cond = (
        n.between(F.least(fn, tn), F.greatest(fn, tn))
        & (~same_parity | (F.pmod(n, F.lit(2)) == F.pmod(fn, F.lit(2))))
        & (F.coalesce(F.col("p_prenum"), F.lit("")) == F.col("prenum_key"))
    )
    hits = mm.join(
        shuffled(seg_s),
        (F.col("zip") == F.col("_szip")) & (F.col("street_norm") == F.col("_sstreet"))
        & (F.col("_level") == F.col("_slevel")) & (F.col("_blk") == F.col("_sblk")),
    ).filter(hit_cond)

    def axis(f: str, t: str) -> Column:
        span = fn - tn
        frac = round_ratio((F.col(t) - F.col(f)) * (n - fn), tn - fn)
        mid = round_ratio(F.col(t) - F.col(f), F.lit(2))
        return degrees(F.col(f) + F.when(span == 0, mid).otherwise(frac))

    ranged = hits.select(
        "norm", "segment_id", "street", "zip", "city", "state", "fips_county",
        axis("from_lat_u", "to_lat_u").alias("lat"), axis("from_lon_u", "to_lon_u").alias("lon"),
        F.col("p_prenum").alias("prenum"), F.col("p_number").alias("number"), F.lit("range").alias("precision"),
        "city_norm", "street_norm", "edits", "p_street", "p_zip", "p_city", "p_state",
    )
    hit_keys = ranged.select("norm", "zip", "street_norm").distinct()
    misses = m.join(shuffled(hit_keys), ["norm", "zip", "street_norm"], "left_anti")
    st = gaz.streets.select(
        "zip", "street_norm", *[F.col(c).alias("_st_" + c) for c in ("street", "city", "state", "fips_county", "lat",
                                                                     "lon", "city_norm")]
    )
    centred = misses.join(shuffled(st), ["zip", "street_norm"]).select(
        "norm", F.lit(None).cast("long").alias("segment_id"), F.col("_st_street").alias("street"), "zip",
        F.col("_st_city").alias("city"), F.col("_st_state").alias("state"),
        F.col("_st_fips_county").alias("fips_county"), F.col("_st_lat").alias("lat"), F.col("_st_lon").alias("lon"),
        F.lit(None).cast("string").alias("prenum"), F.lit(None).cast("string").alias("number"),
        F.lit("street").alias("precision"), F.col("_st_city_norm").alias("city_norm"), "street_norm", "edits",
        "p_street", "p_zip", "p_city", "p_state",
    )
    return ranged.unionByName(centred)


def area_fallback(parsed: DataFrame, matches: DataFrame, gaz: Gazetteer) -> DataFrame:
    """ZIP-centre or city-centre candidates for addresses without any street match."""
    unmatched = parsed.join(shuffled(matches.select("norm").distinct()), "norm", "left_anti")
    place = ("zip", "city", "state", "fips_county", "lat", "lon", "city_norm")
    z = gaz.zips.select(*[F.col(c).alias("_z_" + c) for c in place])
    by_zip = unmatched.join(z, F.col("p_zip") == F.col("_z_zip")).select(
        "norm", *[F.col("_z_" + c).alias(c) for c in place], F.lit("zip").alias("precision"),
        "p_zip", "p_city", "p_state",
    )
    no_zip = unmatched.join(z.select("_z_zip"), F.col("p_zip") == F.col("_z_zip"), "left_anti")
    c = gaz.cities.select(*[F.col(x).alias("_c_" + x) for x in ("city_norm", "state", "city", "fips_county", "lat", "lon")])
    by_city = no_zip.join(
        c,
        (F.col("p_city") == F.col("_c_city_norm")) & (F.col("p_state").isNull() | (F.col("p_state") == F.col("_c_state"))),
    ).select(
        "norm", F.lit(None).cast("string").alias("zip"), F.col("_c_city").alias("city"), F.col("_c_state").alias("state"),
        F.col("_c_fips_county").alias("fips_county"), F.col("_c_lat").alias("lat"), F.col("_c_lon").alias("lon"),
        F.lit("city").alias("precision"), F.col("_c_city_norm").alias("city_norm"),
        "p_zip", "p_city", "p_state",
    )
    out = by_zip.unionByName(by_city)
    return out.select(
        "norm", F.lit(None).cast("long").alias("segment_id"), F.lit(None).cast("string").alias("street"),
        "zip", "city", "state", "fips_county", "lat", "lon",
        F.lit(None).cast("string").alias("prenum"), F.lit(None).cast("string").alias("number"), "precision",
        "city_norm", F.lit(None).cast("string").alias("street_norm"), F.lit(None).cast("int").alias("edits"),
        F.lit(None).cast("string").alias("p_street"), "p_zip", "p_city", "p_state",
    )


def _eq(a: Column, b: Column) -> Column:
    return F.coalesce(a == b, F.lit(False))


def score_candidates(parsed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the integer-point score (divided by 100) to every candidate.

    Street points ``floor(50 * (L - d) / L)`` (L the longer normalised name, d the
    edit distance; 0 on ZIP and city rows), plus 20 for a range hit and 15, 10
    and 5 for an equal ZIP, normalised city and state. NULL never counts as equal.
    """
    c = candidates
    if "p_zip" not in c.columns:
        c = c.join(shuffled(parsed.select("norm", "p_zip", "p_city", "p_state")), "norm")
    longer = F.greatest(F.length("p_street"), F.length("street_norm"))
    street_pts = F.when(
        F.col("precision").isin("range", "street"), F.floor(F.lit(50) * (longer - F.col("edits")) / longer)
    ).otherwise(F.lit(0))
    points = (
        street_pts
        + F.when(F.col("precision") == "range", 20).otherwise(0)
        + F.when(_eq(F.col("p_zip"), F.col("zip")), 15).otherwise(0)
        + F.when(_eq(F.col("p_city"), F.col("city_norm")), 10).otherwise(0)
        + F.when(_eq(F.col("p_state"), F.col("state")), 5).otherwise(0)
    )
    return c.withColumn("score", points.cast("double") / F.lit(100.0))


def candidate_score(
    parsed: DataFrame, gaz: Gazetteer, max_edits: int = 2, materialize_matches: bool = False
) -> DataFrame:
    """Best-scoring candidates of every distinct address, ties included.

    Returns the candidate columns plus ``score``; the window is over distinct
    addresses, so no partition holds more than one address's few candidates.
    With ``materialize_matches`` the street matches, which feed both the
    interpolation and the fallback, are written once instead of computed twice.
    """
    matches = street_match(parsed, gaz, max_edits)
    if materialize_matches:
        matches = materialize(matches, "matches")
    cands = range_interpolate(parsed, matches, gaz).unionByName(area_fallback(parsed, matches, gaz))
    scored = score_candidates(parsed, cands)
    best = scored.withColumn("_max", F.max("score").over(Window.partitionBy("norm")))
    return best.filter(F.col("score") == F.col("_max")).select(*CANDIDATE_COLUMNS, "score")
