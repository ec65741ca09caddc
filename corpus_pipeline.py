"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in order. Each one's result is written to the shared
folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope import workspace
from vacancyscope.llm import exact_dedup, jaccard_join, jobs, line_quality, packing, secret_scan


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of acceptable quality, learned from the labelled ones."""
    return line_quality.keep_good(docs, line_quality.train(docs, jobs.read(spark, tables_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return jaccard_join.drop_similar(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near-copy join", without_near_copies),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces that all stages make of the folder's documents."""
    docs = jobs.read(spark, tables_dir, "documents")
    folder = f"{workspace.new_run_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
