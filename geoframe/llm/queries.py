"""One function per query over a folder of Parquet tables: ``(spark, folder) -> DataFrame``.

The operators return texts, ids and spans; these queries reduce them to counts
and digests, which are small and easy to compare.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoframe.llm import licences, line_blocks, ngram_join, overlap, personal_data, pieces, quality, repeats, resampling, token_counts, token_files, vector_dups
from geoframe.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet("{}/{}.parquet".format(folder, name))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles."""
    return ngram_join.near_duplicate_components(table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document under the SentencePiece model, and the text they decode to, as digests."""
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    both = pieces.round_trip(table(spark, folder, "documents").select("doc_id", "text"), model)
    return both.select("doc_id", "n_tokens", F.sha2("written_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with near copies under the same label, and which one of each group stays."""
    return vector_dups.near_duplicate_vectors(table(spark, folder, "embeddings"))


def byte_tokenizer() -> str:
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in compressed token files written from the corpus."""
    tokenizer = byte_tokenizer()
    path = posixpath.join(checkpoint_dir(spark), "token-files-{}".format(uuid.uuid4().hex))
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer, path, end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of plain finds, their digest, and all spans with the disguised ones."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).cast("long") for kind in personal_data.KINDS]
    counts = [(F.size(plain) - n).alias("n_" + kind) for n, kind in zip(counts, personal_data.KINDS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(plain), 256).alias("base_sha256"), personal_data.listed(F.col("found")).alias("spans"))


def shared_line_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once blocks of lines that an earlier one has are gone."""
    left = line_blocks.remove_shared_blocks(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_removed").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents consist of or name."""
    return licences.find_licences(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages that occur more than once are gone."""
    left = repeats.remove_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark texts."""
    found = overlap.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hits = overlap.hit_words()
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"), "longest"
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn in favour of those that resemble the benchmark texts."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=25)


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 1,024 tokens."""
    counted = token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), byte_tokenizer(), limit=1024)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
