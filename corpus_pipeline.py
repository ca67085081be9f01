"""Prepares a corpus of documents for training a language model, in five stages.

Each stage takes the documents that the one before kept. Stages are written as
Parquet in between, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoframe.llm import line_blocks, ngram_join, overlap, pieces, quality
from geoframe.llm.queries import table, tokenizer_file
from geoframe.session import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.good_documents(docs, table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has; documents of which nothing stays go.

    Null and empty texts stay as they are. ``n_chars``, where there is such a
    column, follows the text.
    """
    # the other columns travel as one, so theirs may have any name
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", "text", F.struct(*(F.col("`{}`".format(c)) for c in others)).alias("others"))
    left = line_blocks.remove_shared_blocks(packed).filter((F.col("_n_removed") == 0) | (F.trim("text") != ""))
    columns = {"text": F.col("text")} | {c: F.col("others.`{}`".format(c)) for c in others}
    if "n_chars" in others:
        new_length = F.when(F.col("_n_removed") > 0, F.length("text")).otherwise(columns["n_chars"])
        columns["n_chars"] = new_length.cast(docs.schema["n_chars"].dataType)
    return left.select(*(columns[c].alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest doc_id.

    Null and empty texts are no duplicates of each other; of repeated rows one stays.
    """
    return ngram_join.first_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark text; null and empty texts hold none."""
    found = overlap.benchmark_matches(docs, table(spark, sf_dir, "benchmark"), keep=docs.columns)
    # columns of docs may be called like the new ones, so all are told apart by their place
    places = ["c{}".format(i) for i in range(len(found.columns))]
    spans = places[len(docs.columns) + found.columns[len(docs.columns) :].index("spans")]
    clean = found.toDF(*places).filter(F.size(spans) == 0)
    return clean.select(*(F.col(place).alias(c) for place, c in zip(places, docs.columns)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of what is left, ready for packing into training sequences."""
    encoded = pieces.encode(docs, pieces.read_model(tokenizer_file("piece_bpe_32k.model")))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("line_blocks", drop_shared_lines),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_copies),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    own = Workspace(spark)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = own.write(stage(spark, docs, sf_dir), name)
    return docs
