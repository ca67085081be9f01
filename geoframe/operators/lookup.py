"""Applying a caller-supplied lookup function to a column of addresses.

The function is the caller's own geocoder (or any per-address service). Each
form calls it once per input row and turns a raised exception into an error
candidate for that row instead of failing the job:

* ``lookup_udf``: the function returns a list of dicts; the result is a
  candidate-list column.
* ``lookup_json_udf``: the function returns JSON text, decoded in Spark.
* ``lookup_partitions``: the function is applied over Arrow batches of each
  partition (``mapInArrow``), emitting flat typed candidate rows directly.

This is the slow path by nature (Python per address); the built-in geocoder
in ``geocode`` needs none of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geoframe.operators.replies import INVALID_RESULT, decode, error_candidate
from geoframe.schema import CANDIDATE_LIST, NUMERIC_FIELDS, RESULT_FIELDS, RESULT_SCHEMA

_DECIMAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _safe_candidates(fn: Callable[[str], list]):
    def call(text):
        try:
            result = fn(text)
            return [{str(k): _as_text(v) for k, v in dict(c).items()} for c in (result or [])]
        except Exception as exc:  # a failed lookup becomes an error candidate for this row
            return [{"error": str(exc)}]

    return call


def lookup_udf(df: DataFrame, col: str, fn: Callable[[str], list], out: str = "candidates") -> DataFrame:
    """Add ``out``: the list of candidate maps that ``fn`` returns for each row's ``col``.

    The UDF is marked nondeterministic so the optimizer never evaluates it
    twice for one row (e.g. when inferring filters for a later explode).
    """
    udf = F.udf(_safe_candidates(fn), CANDIDATE_LIST).asNondeterministic()
    return df.withColumn(out, udf(F.col(col)))


_REPLY = StructType([StructField("text", StringType()), StructField("error", StringType())])


def lookup_json_udf(df: DataFrame, col: str, fn: Callable[[str], str], out: str = "candidates") -> DataFrame:
    """Add ``out``: ``fn``'s JSON reply per row, decoded in Spark.

    A raise gives a one-element error list with the message; text that does not
    decode gives an ``invalid result`` error.
    """

    def call(text):
        try:
            return (fn(text), None)
        except Exception as exc:  # a failed lookup becomes an error candidate for this row
            return (None, str(exc))

    udf = F.udf(call, _REPLY).asNondeterministic()
    tmp = "_" + out + "_reply"
    replied = df.withColumn(tmp, udf(F.col(col)))
    decoded = F.when(F.col(tmp + ".error").isNotNull(), error_candidate(F.col(tmp + ".error"))).otherwise(
        F.coalesce(decode(F.col(tmp + ".text")), error_candidate(F.lit(INVALID_RESULT)))
    )
    return replied.withColumn(out, decoded).drop(tmp)


def _typed(field: str, value):
    if field in NUMERIC_FIELDS:
        if value is None or not _DECIMAL.match(value):
            return None
        return float(value.strip())
    return value


def lookup_partitions(
    df: DataFrame, col: str, fn: Callable[[str], list], keep=None, typed: bool = True, calls: int = 8
) -> DataFrame:
    """Flat candidate rows from ``fn`` applied per partition: ``keep`` columns, then the result fields.

    One row per returned candidate, none for an empty list, and one row with
    only ``error`` set when ``fn`` raises. With ``typed`` lat, lon and score
    are doubles (NULL when not a decimal number); otherwise all are text.
    The output does not depend on how the input is partitioned.

    Each task has up to ``calls`` calls of ``fn`` under way at once, in threads,
    so that waiting for an outside service does not add up; ``fn`` is called
    once per row. Rows keep their order. Use 1 if ``fn`` can't run in threads.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != col]
    fields = RESULT_SCHEMA.fields if typed else [StructField(f, StringType()) for f in RESULT_FIELDS]
    schema = StructType([df.schema[c] for c in keep] + fields)
    safe = _safe_candidates(fn)
    source = df.select(*keep, F.col(col).alias("_lookup_in"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls) as pool:
            for batch in batches:
                yield flat(batch, pool.map(safe, batch.column(len(keep)).to_pylist()))

    def flat(batch: pa.RecordBatch, replies: Iterable[list[dict]]) -> pa.RecordBatch:
        row, found = [], []
        for i, candidates in enumerate(replies):
            row += [i] * len(candidates)
            found += candidates
        results = []
        for field in RESULT_FIELDS:
            values = [cand.get(field) for cand in found]
            number = typed and field in NUMERIC_FIELDS
            results.append(pa.array([_typed(field, v) for v in values] if number else values, pa.float64() if number else pa.string()))
        # kept columns stay in Arrow, so their values come out as they went in
        kept = [batch.column(i).take(pa.array(row, pa.int64())) for i in range(len(keep))]
        return pa.RecordBatch.from_arrays(kept + results, keep + RESULT_FIELDS)

    return source.mapInArrow(run, schema)
