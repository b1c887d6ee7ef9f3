"""The corpus jobs over the tables of one folder.

Each function takes a Spark session and the folder of ``documents``,
``pages`` and ``labels``, and returns a DataFrame over the whole table.
Where an operator gives texts or token ids, the job reduces them to digests
that are small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframes.llm import (
    compression_quality, embedding_dedup, fingerprints, jaccard_join, license_scan, packing, page_text, personal_data,
    pieces, sharding, substring_dedup, token_alignment, url_rules)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _words_sha256(text: Column) -> Column:
    """SHA-256 of a text's words joined by single spaces."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.trim(spaced), 256)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by repetition and compression ratio."""
    return compression_quality.compression_verdicts(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", _words_sha256(F.col("text")).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and how many texts each one resembles."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that disclose it."""
    spans = personal_data.personal_data(_table(spark, data_dir, "documents"))
    found, terms = F.col("identifiers"), F.col("terms")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # Terms never overlap identifiers, so the order by start leaves no ties between them.
    merged = F.array_sort(F.concat(found, terms), lambda a, b: a["start"] - b["start"])
    return spans.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(personal_data.span_text(found), 256).alias("base_sha256"),
        personal_data.span_text(F.when(F.size(terms) > 0, merged).otherwise(found)).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), with_ids=False)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Which shard each document goes to, with nearly equal bytes in each."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.balanced_shards(docs, ["doc_id", "text_crc32"], "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page, by its URL.

    A page is labelled through the document with the same text.
    """
    pages = _table(spark, data_dir, "pages")
    labels = _table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = page_text.labelled_pages(pages, _table(spark, data_dir, "documents"), labels)
    return url_rules.judge_urls(pages, labelled)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far fingerprints tell an edited text and another document apart."""
    found = fingerprints.edited_likeness(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                        F.hex("fingerprint").alias("fingerprint"),
                        F.hex("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents state a licence, and where."""
    return license_scan.license_notices(_table(spark, data_dir, "documents"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piece ids, and a digest of the text decoded from them."""
    decoded = pieces.decode(pieces.encode(_table(spark, data_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          F.sha2("text", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings, and how many others each one resembles."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document."""
    return token_alignment.aligned_tokens(_table(spark, data_dir, "documents"))
