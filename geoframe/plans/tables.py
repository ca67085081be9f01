"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir, name + ".parquet"))
