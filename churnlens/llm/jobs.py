"""Corpus jobs of (spark, folder): each reads the folder's Parquet tables and returns one result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    chunk_dedup, exact_dedup, fill_middle, jaccard_join, lm_scoring, minhash_dedup, packing, piece_codec, quality, sharding,
    suffix_dedup, vector_search,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(parts: int, part: int) -> Column:
    """Whether a document falls into a fixed part of the corpus, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings that a document with a smaller id holds."""
    return suffix_dedup.remove_repeats(_table(spark, sf_dir, "documents")).drop("kept")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    return piece_codec.round_trip(_table(spark, sf_dir, "documents"), piece_codec.read_model())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    return quality.score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), _fold(5, 0))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more on three-word shingles."""
    return jaccard_join.similar_groups(_table(spark, sf_dir, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_search.nearest(_table(spark, sf_dir, "embeddings"), F.pmod("vec_id", F.lit(100)) == 0)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages that a document with a smaller id already has."""
    return chunk_dedup.dedup_passages(_table(spark, sf_dir, "documents"))


def copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, which one of its group of equal texts stays."""
    return exact_dedup.group_copies(_table(spark, sf_dir, "documents"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), packing.read_ranks())


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of every document under word and word-pair counts of six sevenths of the corpus."""
    return lm_scoring.score_texts(_table(spark, sf_dir, "documents"), _fold(7, 2))


def middles_moved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document in fill-in-middle form, and of the text rebuilt from that form."""
    texts = fill_middle.rearrange(_table(spark, sf_dir, "documents"))
    back = fill_middle.restored(F.col("text"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(back, 256).alias("restored_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more on four-word shingles, and which one of each stays."""
    return minhash_dedup.near_duplicates(_table(spark, sf_dir, "documents"), words=4, percent=80)
