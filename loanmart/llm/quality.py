"""Select text that resembles a target corpus using importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one for the target, one for
the raw corpus. A document's importance weight is the ratio of its probabilities under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to weight. See Xie et al., "Data selection for language models via
importance resampling" (NeurIPS 2023).

Both models count every n-gram of every distinct text. Only potential duplicates are shuffled,
each task emits at most one count per bucket, and the top k are found by range-partitioned
ranking, never in a single task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc_nulls_last, lit, log, xxhash64

from loanmart.llm.common import (
    limit_arrow_batch_bytes,
    distinct_texts,
    sanitize_text,
    uniform,
    value_udf,
)
from loanmart.operators.ranking import with_running_totals
from loanmart.runtime import (
    materialize,
    run_concurrently,
    repartition_if_underparallelized,
)

# Matches UTF-8 bytes: a word, a punctuation run, or one character of a script without spaces.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xe2\xea-\xff]+|[^\w\s\x80-\xff]+|[\xe3-\xe9]..")
# Replaces a token equal to the previous one, so that repetition of any word shares one feature.
_REPEAT_MARKER = 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Weights are normalized to a passage of this many n-grams to avoid length bias.
_PASSAGE_NGRAMS = 256


def labelled_target(
    docs: DataFrame, labels: DataFrame, max_docs: int = 200_000
) -> DataFrame:
    """Return documents labelled ``quality = 1``, sampling at most ``max_docs`` ids by hash."""
    positive_ids = labels.filter("quality = 1").select("doc_id").distinct()
    sampled_ids = materialize(
        positive_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    buckets: int = 1 << 16,
    prior_count: float = 4.0,
    text: str = "text",
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each n-gram bucket.

    Both models are smoothed with the same uniform prior, equivalent to ``prior_count`` target
    n-grams per bucket, so rare n-grams are neutral. If either corpus is empty, all log ratios are
    zero. Texts are deduplicated so that heavy duplication does not penalize other texts.
    """
    count_ngrams = partial(_count_ngrams, buckets=buckets, text=text)
    target_counts, raw_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: count_ngrams(target_df),
        lambda: count_ngrams(raw_df),
    )
    if not target_counts.any() or not raw_counts.any():
        return np.zeros(buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + prior_count) / (expected_counts + prior_count))


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int | None = None,
    score_threshold: float = -0.25,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample ``k`` documents using Gumbel top-k.

    Returns one row per input row: its key, ``n_ngrams``, ``score`` (the mean log ratio of its
    n-grams), ``gumbel_key``, ``draw`` (the 1-based rank by ``gumbel_key``) and ``keep``.

    By default ``k`` is the number of documents that score at least ``score_threshold``, so a clean
    corpus is kept in full and a noisy one shrinks by its number of low-quality documents.

    Null texts and texts without tokens have a null score, rank last and are never kept. Ties are
    broken by ascending key, nulls first. Duplicate rows get consecutive ranks. Other columns are
    ignored, and empty input gives an empty result. Sampling is deterministic for a given seed.
    """

    def score_text(utf8: bytes) -> tuple[int, float | None]:
        ratios = log_ratios[ngram_buckets(utf8, len(log_ratios))]
        return len(ratios), ratios.mean() if len(ratios) else None

    texts = repartition_if_underparallelized(
        docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    )
    weight = value_udf(score_text, "n_ngrams long, score double")(
        col("text").cast("binary")
    )
    gumbel_noise = -log(-log(uniform(lit(seed), "id")))
    scored = materialize(
        texts.select("id", weight.alias("weight"))
        .select("id", "weight.*")
        .withColumns(
            {
                "gumbel_key": col("score") * _PASSAGE_NGRAMS + gumbel_noise,
                "rows": lit(1),
            }
        )
    )
    if k is None:
        k = scored.filter(col("score") >= score_threshold).count()
    ranked = with_running_totals(
        scored, [], [desc_nulls_last("gumbel_key"), "id"], ["rows"]
    )
    rank = col("rows_before") + 1
    return ranked.select(
        col("id").alias(key),
        *("n_ngrams", "score", "gumbel_key"),
        rank.alias("draw"),
        ((rank <= k) & col("score").isNotNull()).alias("keep"),
    )


def ngram_buckets(utf8: bytes, buckets: int) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram in a text."""
    tokens = np.fromiter(map(zlib.crc32, _TOKEN_PATTERN.findall(utf8)), np.uint64)
    tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_MARKER
    unigrams = tokens * _HASH_MULTIPLIER
    bigrams = (unigrams[:-1] + tokens[1:]) * _HASH_MULTIPLIER
    return (np.concatenate([unigrams, bigrams]) >> 32).view(np.int64) * buckets >> 32


def _count_ngrams(docs: DataFrame, buckets: int, text: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for utf8 in batch["text"].to_pylist():
                np.add.at(counts, ngram_buckets(utf8, buckets), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    limit_arrow_batch_bytes(docs.sparkSession)
    texts = distinct_texts(docs, text).select(col("text").cast("binary"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, count long")
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts
