"""The operators of this package as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.embedding_dedup import similar_vectors
from tallyspark.llm.language_id import fit_languages, identify_languages
from tallyspark.llm.language_model import score_texts
from tallyspark.llm.licenses import scan_licenses
from tallyspark.llm.mixing import mix_sources
from tallyspark.llm.ngram_join import similar_groups
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.pieces import decode_pieces, encode_pieces
from tallyspark.llm.quality import quality_report
from tallyspark.llm.sharding import shard_documents


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def hash_fold(column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from learning."""
    docs = documents(spark, sf_dir)
    model = fit_languages(docs.where(hash_fold("doc_id", 5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", (hash_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a language model; a seventh of the documents is held out from learning."""
    scored = score_texts(documents(spark, sf_dir), hash_fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, compression ratios and verdict of every document."""
    return quality_report(documents(spark, sf_dir))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(documents(spark, sf_dir), percent=90, width=3)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, sf_dir))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(documents(spark, sf_dir))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly equal vectors of one label."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, copies together."""
    placed = shard_documents(documents(spark, sf_dir), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number, hash and score of the SentencePiece ids of every document, and the checksum of the text decoded from them."""
    encoded = encode_pieces(documents(spark, sf_dir)).select("*", F.size("ids").cast("long").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"))
    kept = ("n_ids", "ids_hash", "score")
    return decode_pieces(encoded, keep=kept).select("doc_id", *kept, F.crc32(F.col("text").cast("binary")).alias("text_crc32"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2 and 3 in turn."""
    return mix_sources(documents(spark, sf_dir))
