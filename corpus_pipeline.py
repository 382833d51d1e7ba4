"""The corpus pipeline: from raw documents to the token ids of a training mix.

Each stage takes the documents that the one before it kept, written as
Parquet, so that a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import exact_copies, language_id, mixing, near_copies, piece_coding
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in some language; texts without any letter go."""
    return language_id.drop_unknown_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that the mix takes from each document, a row for each pass over its source."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text of the mix."""
    return piece_coding.encode_texts(docs, piece_coding.read_model(), ["doc_id", "source"])


STAGES = [
    ("language_id", in_a_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("mix", mixed),
    ("piece_coding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``; returns what the last one wrote."""
    folder = run_dir(spark, "corpus")

    def stage(docs: DataFrame, step: tuple) -> DataFrame:
        name, function = step
        function(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return reduce(stage, STAGES, read_table(spark, data_dir, "documents"))
