"""Address normalisation and parsing as built-in Spark column expressions.

Everything here stays inside the JVM (no Python UDF), so a scan, the
normaliser and the parser share one whole-stage-codegen span.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-token abbreviations applied after cleaning: street suffixes, then directions.
TOKEN_ABBREVIATIONS: dict[str, str] = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "BOULEVARD": "BLVD",
    "DRIVE": "DR",
    "LANE": "LN",
    "COURT": "CT",
    "PLACE": "PL",
    "PARKWAY": "PKWY",
    "HIGHWAY": "HWY",
    "NORTH": "N",
    "SOUTH": "S",
    "EAST": "E",
    "WEST": "W",
}

# Street suffix tokens that end the street part of an address.
SUFFIXES: tuple[str, ...] = ("ST", "AVE", "RD", "BLVD", "DR", "LN", "CT", "PL", "PKWY", "HWY", "WAY")

# Two-letter codes of the fifty US states and the District of Columbia.
STATE_CODES: tuple[str, ...] = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL",
    "IN", "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT",
    "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI",
    "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY", "DC",
)

# Unicode categories of combining marks: without width, with width, enclosing.
MARKS = ("Mn", "Mc", "Me")


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Translate table for accent folding, derived from Unicode data.

    Every character whose canonical decomposition is an ASCII letter followed
    only by combining marks maps to that letter (upper-cased). Combining marks
    come last in the source with no target, so ``translate`` deletes them and
    text that arrives already decomposed folds the same way.
    """
    source, target, marks = [], [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) in MARKS:
            marks.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base, rest = decomposed[0], decomposed[1:]
        if decomposed == ch or not ("A" <= base.upper() <= "Z" and base.isascii()):
            continue
        if all(unicodedata.category(m) in MARKS for m in rest):
            source.append(ch)
            target.append(base.upper())
    return "".join(source) + "".join(marks), "".join(target)


def normalize(col: Column) -> Column:
    """Canonical text form of an address; NULL when nothing is left.

    Upper-cases, folds accented letters to their base letter, turns every run of
    characters outside A-Z and 0-9 into one space, trims, and abbreviates whole
    suffix and direction tokens. Normalising the result again changes nothing.
    """
    source, target = _fold_table()
    folded = F.translate(F.upper(col), source, target)
    cleaned = F.trim(F.regexp_replace(folded, r"[^A-Z0-9]+", " "))
    mapping = F.create_map(*[F.lit(x) for kv in TOKEN_ABBREVIATIONS.items() for x in kv])
    tokens = F.transform(F.split(cleaned, " "), lambda t: F.coalesce(mapping[t], t))
    return _nonempty(F.array_join(tokens, " "))  # evaluates the cleaned text once


PARSED_FIELDS = ("prenum", "number", "street", "city", "state", "zip")

_SUF = "|".join(SUFFIXES)
_STATES = "|".join(STATE_CODES)
_NUM = "[A-Z]?[0-9]{1,6}"


def _nonempty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def with_parsed(df: DataFrame, norm_col: str = "norm", prefix: str = "p_") -> DataFrame:
    """Add the parsed parts of ``norm_col`` as ``prefix``-named columns, in staged projections.

    Works from the right (a four-digit ZIP+4 extension after a five-digit
    token is dropped, then a final five-digit token is the ZIP, then a final
    state or DC code is the state, where CT counts only when the address does
    not start with a house number or an earlier token is a suffix), then from
    the left (a house number of one to six digits with an optional letter
    prefix), then splits the rest at the first suffix that is not the first
    remaining token: the street runs through it and the rest is the city.
    Without a suffix the rest is the street when a number was taken and the
    city otherwise. Every part is NULL when ``norm`` is NULL or the part is empty.

    Each intermediate text is its own projection, so it is computed once per
    row (subexpression elimination does not reach into conditional branches). Use this where the result is
    written out or aggregated; a filter placed directly on the output would be
    inlined back through the stages by the optimizer.
    """
    base = df.columns
    n = F.col(norm_col)
    d = df.select(*base, F.regexp_replace(n, r"^((?:.+ )?[0-9]{5}) [0-9]{4}$", "$1").alias("_s1"))
    s1 = F.col("_s1")
    d = d.select(
        *base,
        _nonempty(F.regexp_extract(s1, r"(?:^| )([0-9]{5})$", 1)).alias("_zip"),
        F.regexp_replace(s1, r"(?:^| )[0-9]{5}$", "").alias("_s2"),
    )
    s2 = F.col("_s2")
    d = d.select(
        *base, "_zip", "_s2",
        F.regexp_extract(s2, r"(?:^| )(" + _STATES + r")$", 1).alias("_st"),
        s2.rlike(r"^" + _NUM + r"(?: |$)").alias("_sw"),
        F.regexp_replace(s2, r" CT$", "").rlike(r"(?:^| )(?:" + _SUF + r")(?: |$)").alias("_sbc"),
    )
    has_state = (F.col("_st") != "") & ((F.col("_st") != "CT") | ~F.col("_sw") | F.col("_sbc"))
    d = d.select(
        *base, "_zip",
        F.when(has_state, F.col("_st")).alias("_state"),
        F.when(has_state, F.regexp_replace(s2, r"(?:^| )[A-Z]{2}$", "")).otherwise(s2).alias("_s3"),
    )
    s3 = F.col("_s3")
    d = d.select(
        *base, "_zip", "_state",
        s3.rlike(r"^" + _NUM + r"(?: |$)").alias("_hn"),
        _nonempty(F.regexp_extract(s3, r"^([A-Z])[0-9]{1,6}(?: |$)", 1)).alias("_prenum"),
        _nonempty(F.regexp_extract(s3, r"^[A-Z]?([0-9]{1,6})(?: |$)", 1)).alias("_number"),
        F.regexp_replace(s3, r"^" + _NUM + r"(?: |$)", "").alias("_s4"),
    )
    d = d.select(
        *base, "_zip", "_state", "_hn", "_prenum", "_number", "_s4", F.split("_s4", " ").alias("_toks"),
    )
    toks = F.col("_toks")
    cut = F.array_min(F.transform(toks, lambda x, i: F.when((i > 0) & x.isin(*SUFFIXES), i)))
    d = d.select(*base, "_zip", "_state", "_hn", "_prenum", "_number", "_s4", "_toks", cut.alias("_cut"))
    cut, k, s4, hn = F.col("_cut"), F.size("_toks"), F.col("_s4"), F.col("_hn")
    street = F.when(cut.isNotNull(), F.array_join(F.slice(toks, 1, cut + 1), " ")).when(hn, _nonempty(s4))
    city = F.when(cut.isNotNull(), F.when(k > cut + 1, F.array_join(F.slice(toks, cut + 2, k - cut - 1), " "))).when(
        ~hn, _nonempty(s4)
    )
    parts = {
        "prenum": F.col("_prenum"), "number": F.col("_number"), "street": street, "city": city,
        "state": F.col("_state"), "zip": F.col("_zip"),
    }
    return d.select(*base, *[parts[k].alias(prefix + k) for k in PARSED_FIELDS])
