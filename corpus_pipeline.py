"""A training corpus from raw documents: quality, language, near duplicates, personal data, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm.language import keep_known_languages
from kiln.llm.near_duplicates import keep_one_of_each
from kiln.llm.packing import pack
from kiln.llm.quality import keep_good_documents
from kiln.llm.surrogates import with_surrogates
from kiln.llm.tokens import vocabulary_path
from kiln.session import new_work_dir
from kiln.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the labelled languages."""
    return keep_known_languages(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data. Their key is random and kept nowhere."""
    return with_surrogates(docs, counts=None)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences with a steady mixture of sources, with their token ids."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_stage),
    ("language", language_stage),
    ("near duplicates", near_duplicate_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one written and read again before the next."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
