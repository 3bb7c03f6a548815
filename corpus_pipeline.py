"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it kept, as a table written in the run's folder, so a lost executor
costs no more than the running stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.jobs import documents
from tallyspark.llm.language_id import fit_languages, keep_identified
from tallyspark.llm.ngram_join import keep_one_per_group
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.quality import keep_good
from tallyspark.session import new_run_dir, write_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labels name."""
    return keep_identified(docs, fit_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, do not repeat themselves and compress as prose does."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return keep_one_per_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus-pipeline"), documents(spark, sf_dir)
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
