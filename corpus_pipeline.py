"""Cleaning pipeline for a text corpus: from raw documents to token ids.

``run`` applies the stages to the documents table in order.  Each stage works
on all documents that the one before it kept, and its result is written before
the next one starts, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivepulse.llm import bpe, decontamination, language_model, line_dedup, simhash
from drivepulse.session import new_work_dir
from drivepulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    return language_model.accepted_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line that several sites share in one document only."""
    return line_dedup.remove_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document, checked by decoding them again."""
    return bpe.digest_encodings(docs, bpe.word_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-{i + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
