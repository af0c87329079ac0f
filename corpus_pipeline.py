"""Corpus pipeline: quality and language filtering, near-deduplication, source mixing and BPE.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve their input columns, whatever their names. Documents are keyed
by id and text together, so rows with a null or duplicate id are evaluated independently. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from loanmart.llm import bpe, language, mixing, quality, simhash
from loanmart.llm.common import read_table, unique_column_name
from loanmart.llm.queries import SOURCE_WEIGHTS
from loanmart.runtime import (
    write_and_reload,
    repartition_if_underparallelized,
    new_work_dir,
)

# A text scores 0.25 when both the language families and the languages within them are tied.
MIN_LANGUAGE_SCORE = 0.3
# A text in a script unseen during training has no known letters, regardless of its score.
MIN_KNOWN_LETTER_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling toward those labeled high quality.

    Null and empty texts are dropped. If no document is labeled, all other rows are kept.
    """
    target_docs = quality.labelled_target(docs, read_table(spark, sf_dir, "labels"))
    keyed_docs = docs.select(_document_key(docs).alias("key"), "text")
    resampled = quality.resample(
        keyed_docs, quality.fit_log_ratios(target_docs, docs), key="key"
    )
    selected_keys = resampled.filter("keep").select("key").distinct()
    return docs.join(
        selected_keys, _document_key(docs) == selected_keys["key"], "left_semi"
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents whose language is identified by a model fit on their ``lang`` column.

    A text is dropped if it has no letters, if the language scores are tied, or if most of its
    letters are outside the predicted language's alphabet. If there are no languages to train on,
    every text containing a letter is kept.
    """
    model = language.fit(docs)
    if not model.within:
        return docs.filter(language.has_letter("text"))
    language_col = unique_column_name(docs, "language")
    confidence = language.language_confidence(model, language.fit_alphabets(docs))
    is_confident = col(language_col)["score"] >= MIN_LANGUAGE_SCORE
    is_known_script = col(language_col)["known_share"] >= MIN_KNOWN_LETTER_SHARE
    return (
        repartition_if_underparallelized(docs)
        .withColumn(language_col, confidence)
        .filter(is_confident & is_known_script)
        .drop(language_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group, keeping the row with the smallest id (nulls first)."""
    groups = simhash.near_duplicate_groups(
        docs.select(_document_key(docs).alias("key"), "text"),
        shingle_words=3,
        radius=3,
        key="key",
    )
    representatives = groups.filter("key = component_id").select(
        "key", lit(1).alias("copies")
    )
    return _replicate_rows(docs, representatives.distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each."""
    keyed_docs = docs.select(_document_key(docs).alias("key"), "source", "text")
    mixed = mixing.mix(keyed_docs, mixing.cycling_weights(SOURCE_WEIGHTS), key="key")
    return _replicate_rows(
        docs, mixed.groupBy("key").agg(F.sum("copies").alias("copies"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and whether they decode back to its text.

    Null text is treated as empty.
    """
    texts = repartition_if_underparallelized(
        docs.select("doc_id", "lang", "source", "text")
    )
    return bpe.encode_verified(texts).select(
        *("doc_id", "lang", "source", "encoding.token_ids"),
        size("encoding.token_ids").cast("long").alias("n_tokens"),
        "encoding.round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def _document_key(docs: DataFrame) -> Column:
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash"))


def _replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return one document per ``key`` in ``copy_counts``, repeated ``copies`` times."""
    # A flat join key lets the deduplication and the join share a single shuffle of the texts.
    keyed_docs = docs.select(
        to_json(_document_key(docs)).alias("key"), struct("*").alias("row")
    )
    positive_counts = copy_counts.filter("copies > 0").withColumn("key", to_json("key"))
    selected_docs = keyed_docs.dropDuplicates(["key"]).join(positive_counts, "key")
    return selected_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
