"""From raw documents to packed training sequences, one written stage at a time.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes it as Parquet and reads it again as the next stage's documents, so a lost
executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.llm import compression_quality, jaccard_join, packing, personal_data, substring_dedup
from chatframes.session import scratch_path


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars brought up to date after a change of text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or barely compress."""
    return compression_quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out long passages that an earlier document has word for word."""
    return _recounted(substring_dedup.remove_repeated_passages(docs), docs.columns)


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask identifiers, and generalise or remove terms that disclose them."""
    return _recounted(personal_data.sanitise(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("personal data", private_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
