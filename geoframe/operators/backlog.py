"""How an outside lookup keeps up with submitted addresses: waiting times and open addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoframe.functions.calendar import utc_day
from geoframe.functions.text import normalize
from geoframe.operators.replies import INVALID_RESULT, decode


def reply_latency(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Per site and UTC day of submission: ``replies, median_seconds, p95_seconds, max_seconds``.

    A reply answers the latest submission of its id and address that had
    arrived when it came back. Redelivered requests count once. Replies that
    answer no submission are counted in one row without site and day.
    """
    asked = replies.dropDuplicates(["request_id"]).select("request_id", "id", "address", "returned_at")
    sent = rows.select(
        F.col("id").alias("_id"), F.col("address").alias("_address"), "site_id", "submitted_at", "loaded_at"
    ).distinct()
    answers = asked.join(
        sent,
        F.col("id").eqNullSafe(F.col("_id"))
        & F.col("address").eqNullSafe(F.col("_address"))
        & (F.col("loaded_at") <= F.col("returned_at")),
        "left",
    )
    latest = F.max_by(F.struct("site_id", "submitted_at"), F.struct("submitted_at", "loaded_at", -F.col("site_id")))
    answered = answers.groupBy("request_id", "returned_at").agg(latest.alias("row")).select("returned_at", "row.*")
    seconds = (F.unix_micros("returned_at") - F.unix_micros("submitted_at")) / 1_000_000
    waits = answered.select("site_id", utc_day("submitted_at").alias("day"), seconds.alias("seconds"))
    return waits.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("replies"),
        F.expr("percentile_disc(0.5) within group (order by seconds)").alias("median_seconds"),
        F.expr("percentile_disc(0.95) within group (order by seconds)").alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def pending_addresses(rows: DataFrame, replies: DataFrame) -> DataFrame:
    """Addresses never answered, or only with failures: ``address, rows, first_loaded_at, failures, last_error``.

    A reply fails when it does not decode or holds an error object. Addresses
    without any letter or digit are not worth a lookup and left out. Both sides
    are reduced to one row per address before they meet.
    """
    wanted = rows.groupBy("address").agg(F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at"))
    wanted = wanted.filter(normalize(F.col("address")).isNotNull())
    once = replies.dropDuplicates(["request_id"]).select(
        "request_id", "address", "returned_at", decode(F.col("result_json")).alias("found")
    )
    errors = F.filter("found", lambda c: F.map_contains_key(c, "error"))
    failed = F.col("found").isNull() | (F.size(errors) > 0)
    message = F.when(F.col("found").isNull(), INVALID_RESULT).otherwise(F.get(errors, F.lit(0))["error"])
    asked = once.select("address", failed.alias("failed"), message.alias("message"), F.struct("returned_at", "request_id").alias("at"))
    per_address = asked.groupBy("address").agg(
        F.every("failed").alias("open"),
        F.count_if("failed").alias("failures"),
        F.max_by("message", F.when(F.col("failed"), F.col("at"))).alias("last_error"),
    )
    return wanted.join(per_address, "address", "left").filter(F.coalesce("open", F.lit(True))).select(
        "address", "rows", "first_loaded_at", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"), "last_error"
    )
