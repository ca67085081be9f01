"""Profiles of submitted addresses: quality, repetition, hot keys, sketches.

Per-row work (normalising) is map-side; every grouping is a partial
aggregation, so a normal form holding a third of all rows is combined in each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from geoframe.functions.text import normalize

UNIT_TOKENS = ("APT", "UNIT", "STE", "SUITE", "LOT", "RM")
PO_BOX = r"(^| )(PO|P O) BOX( |$)"
WILSON_Z = 1.959963984540054  # two-sided 95% normal quantile


def with_norm(rows: DataFrame, col: str = "address") -> DataFrame:
    return rows.withColumn("norm", normalize(F.col(col)))


def address_quality_by_site(addresses: DataFrame, rows: DataFrame) -> DataFrame:
    """Per site: rows, blank, no_number, no_zip, po_box, unit, long_text.

    ``addresses`` is the distinct-address dictionary (``address, norm, p_*``):
    flags are computed once per distinct text, and rows are first reduced to
    (site, text) counts before the join.
    """
    unit = F.exists(F.split("norm", " "), lambda t: t.isin(*UNIT_TOKENS))
    flags = addresses.select(
        F.col("address").alias("_a"),
        F.col("norm").isNull().alias("blank"),
        (F.col("norm").isNotNull() & F.col("p_number").isNull()).alias("no_number"),
        (F.col("norm").isNotNull() & F.col("p_zip").isNull()).alias("no_zip"),
        F.coalesce(F.col("norm").rlike(PO_BOX), F.lit(False)).alias("po_box"),
        F.coalesce(unit, F.lit(False)).alias("unit"),
        F.coalesce(F.length("address") > 200, F.lit(False)).alias("long_text"),
    )
    per_text = rows.groupBy("site_id", F.col("address").alias("_a")).agg(F.count(F.lit(1)).alias("n"))
    j = per_text.join(flags, per_text["_a"].eqNullSafe(flags["_a"]))
    names = ("blank", "no_number", "no_zip", "po_box", "unit", "long_text")
    return j.groupBy("site_id").agg(
        F.sum("n").alias("rows"),
        *[F.sum(F.when(F.col(n), F.col("n")).otherwise(0)).cast("long").alias(n) for n in names],
    )


def address_repeat_counts(rows: DataFrame) -> DataFrame:
    """Per normal form: rows, ids, sites, variants (raw texts), first_at, last_at.

    The ids, sites and texts of a normal form are told apart by 64-bit hashes,
    and the texts also carry the counts and times of their rows, so that little
    is shuffled for each row.
    """
    columns = ("id", "site_id", "address")
    values = F.array(*[F.struct(F.lit(c).alias("kind"), F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("value")) for c in columns])
    found = with_norm(rows).filter(F.col("norm").isNotNull()).select("norm", "submitted_at", F.explode(values).alias("v"))
    is_text = F.col("v.kind") == "address"
    at = F.when(is_text, F.col("submitted_at"))
    distinct = found.groupBy("norm", "v.kind", "v.value").agg(
        F.count_if(is_text).alias("rows"), F.min(at).alias("first_at"), F.max(at).alias("last_at")
    )
    return distinct.groupBy("norm").agg(
        F.sum("rows").alias("rows"),
        *[F.count(F.when(F.col("kind") == c, F.col("value"))).alias(name) for c, name in zip(columns, ("ids", "sites", "variants"), strict=True)],
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def shared_address_hotspots(rows: DataFrame, sites: DataFrame, min_ids: int = 20) -> DataFrame:
    """Normal forms shared by at least ``min_ids`` ids, with their busiest site."""
    n = with_norm(rows).filter(F.col("norm").isNotNull())
    per_site = n.groupBy("norm", "site_id").agg(F.count(F.lit(1)).alias("c"))
    top = per_site.groupBy("norm").agg(
        F.sum("c").alias("rows"),
        F.max_by(F.col("site_id"), F.struct(F.col("c"), (-F.col("site_id")).alias("neg"))).alias("top_site_id"),
    )
    ids = n.groupBy("norm").agg(F.count_distinct("id").alias("ids")).filter(F.col("ids") >= min_ids)
    names = sites.select(F.col("site_id").alias("top_site_id"), F.col("site_name").alias("top_site_name"))
    return (
        ids.join(top, "norm")
        .join(names, "top_site_id", "left")
        .select("norm", "ids", "rows", "top_site_id", "top_site_name")
    )


def approx_distinct_addresses_by_site(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per site: exact row count and a HyperLogLog++ estimate of distinct normal forms."""
    return with_norm(rows).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("norm", rsd).alias("distinct_addresses")
    )


def frequent_norms(rows: DataFrame, min_share: float = 0.004, support: float = 0.004) -> DataFrame:
    """Normal forms holding more than ``min_share`` of all non-NULL normal forms, with exact counts.

    Two passes and no shuffle of all distinct addresses: a frequent-items
    summary (built per partition, merged, at most about ``1 / support`` keys,
    and containing every key above ``support``) proposes candidates; one
    aggregation then counts the candidates exactly, and every other row under
    a single NULL key, which gives the total in the same pass.
    """
    n = with_norm(rows).filter(F.col("norm").isNotNull()).select("norm")
    found = n.stat.freqItems(["norm"], support).first()
    candidates = sorted(found[0]) if found and found[0] else []
    key = F.when(F.col("norm").isin(*candidates), F.col("norm")) if candidates else F.lit(None).cast("string")
    counted = n.groupBy(key.alias("norm")).agg(F.count(F.lit(1)).alias("rows"))
    # ``counted`` has at most len(candidates) + 1 rows, so this global window is bounded
    total = F.sum("rows").over(Window.partitionBy())
    share = counted.withColumn("_total", total)
    return share.filter(F.col("norm").isNotNull() & (F.col("rows") > F.col("_total") * F.lit(min_share))).select(
        "norm", "rows"
    )


def wilson_interval(k, n, z: float = WILSON_Z):
    """95% Wilson score interval columns (low, high) for k successes in n trials."""
    p = k / n
    denom = 1 + z * z / n
    centre = (p + z * z / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / denom
    return centre - half, centre + half


def sample_rows(rows: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling)."""
    return rows.sample(withReplacement=False, fraction=fraction, seed=seed)


def match_rate_from_sample(sampled_status: DataFrame) -> DataFrame:
    """Per site of a sample with ``status``: sampled, share geocoded and its Wilson interval."""
    g = sampled_status.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.sum(F.when(F.col("status") == "geocoded", 1).otherwise(0)).alias("_k"),
    )
    k, n = F.col("_k").cast("double"), F.col("sampled").cast("double")
    low, high = wilson_interval(k, n)
    return g.select("site_id", "sampled", (k / n).alias("share"), low.alias("low"), high.alias("high"))


def score_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per site: exact count of scored rows and approximate median and 90th percentile."""
    s = scored.filter(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return s.groupBy("site_id").agg(F.count(F.lit(1)).alias("scored"), q.alias("_q")).select(
        "site_id", "scored", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )

