import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, when

from loanmart.llm import quality, queries
from tests.llm.support import (
    collect_ordered_by_id,
    frame,
    generate_text,
    make_documents_df,
)
from tests.support import read_raw_rows, get_sample_dir, to_sorted_tuples

CLEAN_TEXTS = [generate_text(seed, 300) for seed in range(300)]
# Synthetic low-quality texts: all caps, symbol noise and repeated words.
LOW_QUALITY_TEXTS = [
    *(generate_text(seed).upper().replace(" ", "!! ") for seed in range(10)),
    *(generate_text(seed).replace(" ", " ### ") for seed in range(10)),
    *(f"word{seed} " * 100 for seed in range(10)),
]


def test_log_ratios_count_all_ngrams_in_both_corpora(spark):
    target = CLEAN_TEXTS[:5]
    raw = [*CLEAN_TEXTS[:20], *LOW_QUALITY_TEXTS, generate_text(1, 50_000)]
    target_counts, raw_counts = (
        Counter(
            int(b) for text in corpus for b in quality.ngram_buckets(text.encode(), 64)
        )
        for corpus in (target, raw)
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        math.log((target_counts[b] + 4) / (raw_counts[b] * scale + 4))
        for b in range(64)
    ]
    ratios = quality.fit_log_ratios(
        make_documents_df(spark, target),
        make_documents_df(spark, [*raw, None]),
        buckets=64,
    )
    assert ratios == pytest.approx(expected)
    assert len(quality.ngram_buckets("One, 中文".encode(), 64)) == 4 + 3


def test_resample_drops_low_quality_text_and_keeps_clean_text_outside_target(spark):
    docs = make_documents_df(spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS)
    resampled_df = quality.resample(
        docs, quality.fit_log_ratios(make_documents_df(spark, CLEAN_TEXTS[:100]), docs)
    )
    assert collect_ordered_by_id(resampled_df, "keep") == [True] * len(CLEAN_TEXTS) + [
        False
    ] * len(LOW_QUALITY_TEXTS)


def test_resample_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_df(spark, CLEAN_TEXTS)
    resampled_df = quality.resample(
        docs, quality.fit_log_ratios(make_documents_df(spark, CLEAN_TEXTS[:30]), docs)
    )
    assert all(collect_ordered_by_id(resampled_df, "keep"))


@pytest.mark.parametrize("in_target", [0, 1000])
def test_heavy_duplication_does_not_penalize_clean_text(spark, in_target):
    docs = make_documents_df(spark, CLEAN_TEXTS + CLEAN_TEXTS[-1:] * 1000)
    target = make_documents_df(spark, CLEAN_TEXTS[:100] + CLEAN_TEXTS[-1:] * in_target)
    assert all(
        collect_ordered_by_id(
            quality.resample(docs, quality.fit_log_ratios(target, docs)), "keep"
        )
    )


def test_log_ratios_deduplicate_texts_at_high_cardinality(spark):
    distinct_df = spark.range(30_000).select(
        format_string("text %d", "id").alias("text")
    )
    target = make_documents_df(spark, CLEAN_TEXTS[:5])
    clean_df = make_documents_df(spark, CLEAN_TEXTS).select("text")
    baseline_ratios = quality.fit_log_ratios(target, clean_df.union(distinct_df))
    ratios_with_duplicates = quality.fit_log_ratios(
        target, clean_df.union(distinct_df).union(distinct_df)
    )
    assert np.array_equal(baseline_ratios, ratios_with_duplicates)


def test_documents_are_sampled_in_proportion_to_weights(spark):
    log_ratios = np.zeros(1024)
    log_ratios[quality.ngram_buckets(b"heavy", 1024)] = math.log(3) / 256
    word = when(col("id") % 2 == 0, "heavy").otherwise("light")
    docs = spark.range(60_000).select(col("id").alias("doc_id"), word.alias("text"))
    resampled = (
        quality.resample(docs, log_ratios, k=2000).toArrow().sort_by("draw").to_pydict()
    )
    assert resampled["keep"] == [True] * 2000 + [False] * 58_000
    assert resampled["gumbel_key"] == sorted(resampled["gumbel_key"], reverse=True)
    assert np.mean(np.array(resampled["doc_id"][:2000]) % 2 == 0) == pytest.approx(
        0.75, abs=0.03
    )


def test_resample_handles_edge_case_rows_and_empty_target(spark):
    rows = [(1, "a b", 9), (1, "a b", 9), (None, "c", 9), (2, None, 9), (3, " ", 9)]
    docs = frame(spark, "doc_id long, text string, score int", rows)
    neutral_ratios = quality.fit_log_ratios(docs.limit(0), docs)
    assert to_sorted_tuples(
        quality.resample(docs, neutral_ratios, k=99), "doc_id", "score", "keep"
    ) == [
        (None, 0, True),
        (1, 0, True),
        (1, 0, True),
        (2, None, False),
        (3, None, False),
    ]
    assert (
        quality.resample(docs.filter("doc_id = 1"), neutral_ratios, k=1)
        .filter("keep")
        .count()
        == 1
    )
    assert quality.resample(docs.limit(0), neutral_ratios).count() == 0


def test_labelled_target_selects_high_quality_documents_up_to_max_docs(spark):
    labels = frame(
        spark, "doc_id long, quality int", [(0, 0), (1, None), *[(2, 1)] * 2, (3, 1)]
    )
    docs = make_documents_df(spark, "abcde")
    assert to_sorted_tuples(quality.labelled_target(docs, labels)) == [
        (2, "c"),
        (3, "d"),
    ]
    assert quality.labelled_target(docs, labels, max_docs=1).count() == 1


def test_quality_resampling_is_accurate_on_held_out_labels(spark, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{get_sample_dir()}/documents.parquet")
    labels = spark.read.parquet(f"{get_sample_dir()}/labels.parquet")
    labels.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    keep_by_id = dict(
        to_sorted_tuples(
            queries.quality_resampling(spark, str(tmp_path)), "doc_id", "keep"
        )
    )
    held_out = [
        row for row in read_raw_rows(get_sample_dir(), "labels") if row["doc_id"] % 2
    ]
    keep_rates = {
        q: np.mean([keep_by_id[r["doc_id"]] for r in held_out if r["quality"] == q])
        for q in (0, 1)
    }
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
