"""Continuous versions of the geocoding jobs, on Structured Streaming.

Sources are folders of Parquet files read as file streams (new files are
picked up oldest first, all that have arrived in one micro-batch unless
``max_files`` limits it). Sinks are written per micro-batch into a folder keyed
by the batch id with overwrite, so a batch replayed after a restart replaces
its own output instead of adding to it; progress lives in the query's
checkpoint folder. ``trigger(availableNow=True)`` drains what has arrived and
stops, which suits scheduled runs as well as tests.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoframe.functions.calendar import utc_day
from geoframe.operators import geocode as gc
from geoframe.operators import replies
from geoframe.operators.gazetteer import Gazetteer
from geoframe.operators.records import current_from_events, event_table, merge_events
from geoframe.session import workspace

LATE_AFTER = "7 days"


def _batch_dir(root: str, batch_id: int) -> str:
    return posixpath.join(root, "batch={:012d}".format(batch_id))


def _run(query_builder, checkpoint: str, max_files: int | None) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _source(spark: SparkSession, source_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def geocode_append(
    spark: SparkSession,
    source_dir: str,
    schema,
    gaz: Gazetteer,
    sink_dir: str,
    checkpoint: str,
    min_score: float = 0.5,
    max_files: int | None = None,
) -> None:
    """Geocode arriving address rows (one thresholded row per input row) into ``sink_dir``.

    Lateness plays no role: every row that arrives is geocoded.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        with workspace(spark):
            gc.geocode_threshold(df, gaz, min_score).write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run(_source(spark, source_dir, schema, max_files).writeStream.foreachBatch(batch), checkpoint, max_files)


def site_daily_counts(
    spark: SparkSession, source_dir: str, schema, sink_dir: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Rows per site and UTC day of submission, with rows more than seven days late counted apart.

    A stateful streaming aggregation (state in the checkpoint); each batch
    writes the updated groups to its own folder, and ``read_latest_counts``
    keeps the newest value per group.
    """
    rows = _source(spark, source_dir, schema, max_files)
    late = F.col("loaded_at") > F.col("submitted_at") + F.expr("INTERVAL " + LATE_AFTER)
    agg = rows.groupBy("site_id", utc_day("submitted_at").alias("day")).agg(
        F.sum(F.when(late, 0).otherwise(1)).cast("long").alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run(agg.writeStream.outputMode("update").foreachBatch(batch), checkpoint, max_files)


def read_latest_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest count of every (site, day) group written by ``site_daily_counts``."""
    out = spark.read.parquet(sink_dir)
    latest = out.groupBy("site_id", "day").agg(F.max_by(F.struct("rows", "late"), F.col("batch")).alias("v"))
    return latest.select("site_id", "day", "v.rows", "v.late")


def lookup_flatten(
    spark: SparkSession, source_dir: str, schema, sink_dir: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Flatten arriving lookup replies into typed candidate rows, ignoring redelivered requests.

    Redeliveries are dropped by the stream's own deduplication on
    ``request_id`` (its state lives in the checkpoint), so a request seen in
    any earlier batch adds nothing.
    """
    once = _source(spark, source_dir, schema, max_files).dropDuplicates(["request_id"])

    def batch(df: DataFrame, batch_id: int) -> None:
        flat = replies.flatten_replies(df.select("request_id", "id", "address", "result_json"))
        flat.write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run(once.writeStream.foreachBatch(batch), checkpoint, max_files)


def change_upsert(
    spark: SparkSession, source_dir: str, schema, log_dir: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Record arriving address changes as a log of per-batch winning events per id.

    Each batch keeps, per id, its own winning change (deletes included) and
    appends it under the batch id. Winning is a maximum over a total order, so
    ``read_current`` merging the log with the base in any order gives the
    same table: a late change never overwrites a newer one, and a redelivered
    change (same change_id) changes nothing. Each batch costs only its own size.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_events(event_table(None, df)).write.mode("overwrite").parquet(_batch_dir(log_dir, batch_id))

    _run(_source(spark, source_dir, schema, max_files).writeStream.foreachBatch(batch), checkpoint, max_files)


def read_current(spark: SparkSession, base: DataFrame, log_dir: str) -> DataFrame:
    """The current-address table (``id, address, updated_at, source``): base rows merged with the change log."""
    logged = spark.read.parquet(log_dir).drop("batch")
    return current_from_events(merge_events(event_table(base, None), logged))


def overdue_lookups(
    spark: SparkSession,
    rows_dir: str,
    rows_schema,
    replies_dir: str,
    replies_schema,
    sink_dir: str,
    checkpoint: str,
    wait: str = "30 minutes",
    disorder: str = "10 minutes",
    max_files: int | None = None,
) -> None:
    """Each arriving row with every reply that answers it within ``wait``, or marked ``overdue`` once none can.

    A reply answers a row with equal ``id`` and ``address`` (NULL equals NULL) if
    it comes back between the row's ``loaded_at`` and ``wait`` later. Redelivered
    replies count once. Both streams' clocks are the times in their rows, less
    ``disorder``, by which rows may arrive out of order; rows that are later still
    are dropped. What can't match any more leaves the state.

    A stream without traffic holds the clock up. Then send it a row in which
    only ``loaded_at`` or ``returned_at`` is set: it moves the clock and gives no
    result.
    """
    key = lambda: F.to_json(F.struct("id", "address"))  # leaves out NULLs, so they are equal
    waiting = _source(spark, rows_dir, rows_schema, max_files).withWatermark("loaded_at", disorder)
    came = _source(spark, replies_dir, replies_schema, max_files).withWatermark("returned_at", disorder)
    came = came.select("request_id", "returned_at", key().alias("_answers")).dropDuplicates(["request_id", "returned_at"])
    in_time = F.col("returned_at").between(F.col("loaded_at"), F.col("loaded_at") + F.expr("INTERVAL " + wait))
    joined = waiting.withColumn("_asks", key()).join(came, (F.col("_asks") == F.col("_answers")) & in_time, "left_outer")

    def batch(df: DataFrame, batch_id: int) -> None:
        told = df.filter(F.col("submitted_at").isNotNull()).drop("_asks", "_answers")
        told.withColumn("overdue", F.col("returned_at").isNull()).write.mode("overwrite").parquet(_batch_dir(sink_dir, batch_id))

    _run(joined.writeStream.foreachBatch(batch), checkpoint, max_files)
