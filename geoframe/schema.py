"""Result fields of a geocode and their Spark types."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The twelve result fields, in output order, with their types.
RESULT_TYPES: dict[str, str] = {
    "street": "string",
    "zip": "string",
    "city": "string",
    "state": "string",
    "lat": "double",
    "lon": "double",
    "fips_county": "string",
    "score": "double",
    "prenum": "string",
    "number": "string",
    "precision": "string",
    "error": "string",
}
RESULT_FIELDS: list[str] = list(RESULT_TYPES)

# The eleven fields of a candidate (everything but error).
CANDIDATE_FIELDS: list[str] = [f for f in RESULT_FIELDS if f != "error"]

# Fields that a lookup reply carries as numbers and that are typed as doubles.
NUMERIC_FIELDS = ("lat", "lon", "score")

CANDIDATE_LIST = ArrayType(MapType(StringType(), StringType()))

RESULT_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if kind == "double" else StringType())
        for name, kind in RESULT_TYPES.items()
    ]
)

