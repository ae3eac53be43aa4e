"""Prepare a document table for language model training, stage by stage.

``run(spark, path)`` reads ``<path>/documents.parquet``.  Each stage gets all that the
one before it kept, as a table written to the shared folder, so a stopped run loses at
most one stage.  Every stage but the last returns the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import neighbours, packing, personal, quality, suffixes
from switchyard.llm.tables import read, shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_texts(docs, quality.learn_line_field(docs, read(spark, path, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id, and repeated rows of it once."""
    others = neighbours.similar_groups(docs).where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cut strings that an earlier document already has."""
    return suffixes.without_earlier_strings(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Put the kind of personal data, such as an e-mail address, where the data stood."""
    return personal.mask_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Give every token piece its place in a training sequence."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_strings", remove_repeated_strings),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    docs = read(spark, path, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, path).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
