"""Queries that run each corpus operator on a full table in a data directory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, sha2, size

from loanmart.llm import (
    bpe,
    kdtree,
    language,
    licenses,
    mixing,
    neighbours,
    quality,
    simhash,
    warc,
    wrappers,
)
from loanmart.llm.common import batch_udf, read_table
from loanmart.runtime import repartition_if_underparallelized, new_work_dir

SOURCE_WEIGHTS = (1, 2, 3)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, hashing both outputs so tokenizations can be compared."""
    docs = repartition_if_underparallelized(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return bpe.encode(docs).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        batch_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2(bpe.decoded("token_ids"), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by quantised inner product for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return kdtree.top_k(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5, scale=256
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.find_nearest_neighbours(
        index, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a work directory and read the records back."""
    archive_dir = new_work_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = language.fit(docs.filter("NOT held_out"))
    texts = repartition_if_underparallelized(docs.select("doc_id", "held_out", "text"))
    return language.identify_language(texts, model).selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.family",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using wrappers induced from the same pages."""
    pages = read_table(spark, data_dir, "pages")
    texts = wrappers.extract_text(pages, wrappers.induce_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mixing.cycling_weights(SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality and flag the sampled ones."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    log_ratios = quality.fit_log_ratios(quality.labelled_target(docs, labels), docs)
    return quality.resample(docs, log_ratios)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence (null if none) and all detected licences."""
    return licenses.detect_licenses(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "get(licenses, 0).license AS license",
        "get(licenses, 0).dice AS dice",
        "array_distinct(licenses.license) AS licenses",
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    packed_ids = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in packed_ids], pa.string()
    )
