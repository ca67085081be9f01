"""Shaping replies of an outside lookup program into candidate rows.

A reply is JSON text: an array of objects, one per candidate, each mapping a
field name to a value. Decoding, error handling, one-row-per-candidate and the
lift to typed columns are all built-in expressions (``from_json``,
``posexplode``, map access, guarded casts), so they run inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoframe.operators.skew import join_with_hot_keys
from geoframe.schema import NUMERIC_FIELDS, RESULT_FIELDS, RESULT_TYPES
from geoframe.session import materialize

REPLY_TYPE = "array<map<string,string>>"
INVALID_RESULT = "invalid result"
# A JSON number outside strings, after anything that is neither a number nor a cut string. Numbers
# are read as marked strings, since a JSON reader would respell them.
NUMBER_OUTSIDE_STRINGS = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
)
NUMBER_MARK = "\ufdd0"  # a code point that never stands for a character
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decode(col: Column) -> Column:
    """Reply text to a list of candidate maps; NULL when the text is not an array of objects.

    String values are kept as is and other values become their JSON text, with
    numbers spelled as they came (``1.50`` stays ``1.50``). Text after the array
    and elements that are not objects make the reply undecodable.
    """
    marked = F.regexp_replace(col, NUMBER_OUTSIDE_STRINGS, '$1"{}$2"'.format(NUMBER_MARK))
    # the second field is only found when the array is the whole text
    wrapped = F.concat(F.lit('{"reply":'), marked, F.lit(',"whole":"yes"}'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, "reply {}, whole string".format(REPLY_TYPE), options)
    reply = F.when((parsed["whole"] == "yes") & ~F.exists(parsed["reply"], F.isnull), parsed["reply"])
    unmarked = '"?{}([-+.0-9eE]*)"?'.format(NUMBER_MARK)
    restored = lambda _, v: F.when(F.contains(v, F.lit(NUMBER_MARK)), F.regexp_replace(v, unmarked, "$1")).otherwise(v)
    return F.transform(reply, lambda c: F.transform_values(c, restored))


def parse_results(df: DataFrame, col: str = "result_json", out: str = "candidates") -> DataFrame:
    """Replace the reply text column ``col`` by its decoded candidate list ``out``."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, decode(F.col(col)).alias(out))


def error_candidate(message: Column) -> Column:
    """A one-element candidate list holding only ``error``."""
    return F.array(F.create_map(F.lit("error"), message))


def error_rows(df: DataFrame, col: str = "candidates") -> DataFrame:
    """Replace undecodable replies (NULL lists) by an ``invalid result`` error candidate."""
    return df.withColumn(col, F.coalesce(F.col(col), error_candidate(F.lit(INVALID_RESULT))))


def explode_results(
    df: DataFrame, col: str = "candidates", keep_unmatched: bool = False, pos: str = "pos", out: str = "candidate"
) -> DataFrame:
    """One row per candidate with its 0-based position; replies without candidates dropped or kept once."""
    keep = [c for c in df.columns if c != col]
    gen = F.posexplode_outer(col) if keep_unmatched else F.posexplode(col)
    return df.select(*keep, gen.alias(pos, out))


def check_no_collision(df: DataFrame, names, prefix: str) -> None:
    """Refuse result columns that would overwrite input columns."""
    clash = sorted({prefix + n for n in names} & set(df.columns))
    if clash:
        raise ValueError(
            "input already has column(s) {}; pass a prefix for the result columns".format(", ".join(clash))
        )


def widen_results(df: DataFrame, col: str = "candidate", fields=RESULT_FIELDS, prefix: str = "") -> DataFrame:
    """Lift map keys to text columns (exact key, NULL when absent) and drop the map."""
    keep = [c for c in df.columns if c != col]
    check_no_collision(df.select(*keep), fields, prefix)
    return df.select(*keep, *[F.col(col)[f].alias(prefix + f) for f in fields])


def widen_dynamic(df: DataFrame, col: str = "candidate", prefix: str = "") -> DataFrame:
    """One text column per key seen in any map of ``col``, sorted by name.

    The maps are written once, since they are read twice: for their distinct
    keys and for the result. Only the sorted key names reach the driver, as the
    header of the result.
    """
    df = materialize(df, "candidates")
    keys = sorted(r["k"] for r in df.select(F.explode(F.map_keys(col)).alias("k")).distinct().collect())
    return widen_results(df, col, keys, prefix)


def to_double(col: Column) -> Column:
    """Text holding a decimal number (spaces around allowed) as a double; NULL otherwise."""
    return F.when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast("double"))


def typed_results(df: DataFrame, prefix: str = "") -> DataFrame:
    """Conform widened result columns to the fixed order and types (lat, lon, score as doubles).

    Columns other than the twelve result fields come first, in their order;
    absent result fields become typed NULLs.
    """
    names = {prefix + f for f in RESULT_FIELDS}
    keep = [c for c in df.columns if c not in names]
    cols = []
    for f in RESULT_FIELDS:
        src = F.col(prefix + f) if (prefix + f) in df.columns else F.lit(None).cast("string")
        typed = to_double(src) if f in NUMERIC_FIELDS else src.cast(RESULT_TYPES[f])
        cols.append(typed.alias(prefix + f))
    return df.select(*keep, *cols)


def flatten_replies(df: DataFrame, col: str = "result_json", keep_unmatched: bool = False) -> DataFrame:
    """Reply text to typed candidate rows: decode, error rows, explode, widen, type."""
    decoded = error_rows(parse_results(df, col, "_cands"), "_cands")
    exploded = explode_results(decoded, "_cands", keep_unmatched, "_pos", "_cand").drop("_pos")
    return typed_results(widen_results(exploded, "_cand"))


def typed_points(replies: DataFrame) -> DataFrame:
    """Candidates that have a point, each distinct request once.

    Columns ``request_id, id, address, returned_at, pos`` (the place in the
    reply, from 0), ``zip, fips_county`` as text and ``lat, lon, score`` as
    doubles.
    """
    once = replies.dropDuplicates(["request_id"]).select("request_id", "id", "address", "returned_at", "result_json")
    found = once.select("request_id", "id", "address", "returned_at", F.posexplode(decode(F.col("result_json"))))
    typed = found.select(
        "request_id", "id", "address", "returned_at", "pos", *[F.col("col")[k].alias(k) for k in ("zip", "fips_county")],
        *[to_double(F.col("col")[k]).alias(k) for k in ("lat", "lon", "score")],
    )
    return typed.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def attach_results(
    rows: DataFrame, results: DataFrame, on: str = "address", keep_unmatched: bool = False
) -> DataFrame:
    """Each row of ``rows`` beside every candidate of ``results`` with the same ``on`` text (NULL = NULL).

    ``results`` holds ``on`` and the twelve typed result fields; its distinct
    rows are used. Rows of hot texts are joined without a shuffle (see ``skew``).
    """
    check_no_collision(rows, RESULT_FIELDS, "")
    cands = results.select(F.col(on).alias("_k"), *RESULT_FIELDS).distinct()
    counts = materialize(rows.groupBy(F.col(on).alias("_k")).agg(F.count(F.lit(1)).alias("_n")), "text_counts")
    keyed = rows.withColumn("_k", F.col(on))
    joined = join_with_hot_keys(keyed, cands, "_k", counts, "_n", "left" if keep_unmatched else "inner")
    return joined.select(*rows.columns, *[F.col(f).cast(RESULT_TYPES[f]).alias(f) for f in RESULT_FIELDS])


def error_summary(replies: DataFrame, col: str = "result_json", key: str = "request_id", id_col: str = "id") -> DataFrame:
    """Failed requests per error message: ``error, requests, ids``.

    Each request counts once (copies collapse); a reply that does not decode
    fails with ``invalid result``; a reply with error objects counts under
    each distinct message it holds.
    """
    once = replies.dropDuplicates([key])
    cands = decode(F.col(col))
    messages = F.when(cands.isNull(), F.array(F.lit(INVALID_RESULT))).otherwise(
        F.array_distinct(
            F.transform(
                F.filter(cands, lambda c: F.map_contains_key(c, "error")), lambda c: c["error"]
            )
        )
    )
    per_request = once.select(key, id_col, F.explode(messages).alias("error"))
    return per_request.groupBy("error").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(id_col).alias("ids")
    )
