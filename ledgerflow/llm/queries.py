"""The training-data jobs over the tables of one folder: each takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (bpe, decontaminate, main_text, minhash, outliers, personal_data, pitman_yor,
                            secrets, sharding, vector_codes)
from ledgerflow.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_text(read_table(spark, tables_dir, "pages"))


def digests(encoded: DataFrame) -> DataFrame:
    """Token counts and SHA-256 digests of the ids (in decimal, joined by commas) and of the decoded text."""
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return digests(bpe.encode_and_decode(read_table(spark, tables_dir, "documents"),
                                         bpe.read_tokenizer(tokenizer or tokenizer_path())))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=2, percent=80)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_digests(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them, by a hash of doc_id, is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return pitman_yor.score_documents(read_table(spark, tables_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return outliers.quality_verdicts(read_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in 24 shards whose row counts differ by one at most (the law "rows")."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with what the coding loses."""
    return vector_codes.vector_codes(read_table(spark, tables_dir, "embeddings"))
