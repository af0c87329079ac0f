from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import frame, generate_text
from tests.support import read_raw_rows, get_sample_dir, to_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string"
LONG_TEXT = generate_text(1000, words=30_000)
CLEAN_DOCS = [(n, generate_text(n, 200), "en", "ab"[n % 2]) for n in range(120)]
# Synthetic edge cases that the stages should either filter out or preserve.
INJECTED_DOCS = [
    *((n, generate_text(n).replace(" ", " $$$ "), "en", "a") for n in range(200, 210)),
    (210, None, None, None),
    (211, "", "en", "a"),
    (220, "1024 2048", "en", "a"),
    (230, CLEAN_DOCS[5][1], "en", "b"),
    CLEAN_DOCS[6],
    (231, LONG_TEXT, None, None),
    (232, LONG_TEXT + " ba", "en", "a"),
    (None, generate_text(2000), "en", "a"),
    (None, generate_text(2001), "en", "a"),
    (7, generate_text(2002), "en", "a"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels_df = frame(spark, "doc_id long, quality int", [(n, 1) for n in range(60)])
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def run_stages(spark, docs_df, data_dir, folder) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{folder}/{name}")
        results.append(docs_df := spark.read.parquet(f"{folder}/{name}"))
    return results


def test_each_stage_removes_only_expected_rows(spark, data_dir, tmp_path):
    colliding_columns = dict.fromkeys(
        ["key", "row", "copies", "language", "score", "size"], lit("mine")
    )
    docs_df = frame(spark, SCHEMA, CLEAN_DOCS + INJECTED_DOCS).withColumns(
        colliding_columns
    )
    *filtered_dfs, mixed_df, tokens_df = run_stages(spark, docs_df, data_dir, tmp_path)
    stage_rows = [Counter(to_sorted_tuples(df)) for df in (docs_df, *filtered_dfs)]
    removed_ids = [
        sorted(row[0] for row in (a - b).elements())
        for a, b in zip(stage_rows, stage_rows[1:])
    ]
    assert removed_ids == [list(range(200, 212)), [220], [6, 230, 232]]
    assert all(df.columns == docs_df.columns for df in (*filtered_dfs, mixed_df))

    sampled_rows = Counter(to_sorted_tuples(mixed_df))
    assert set(sampled_rows) < set(stage_rows[-1]) and max(sampled_rows.values()) == 2
    words_by_source = Counter()
    for (_, text, _, source, *_), copies in sampled_rows.items():
        words_by_source[source] += copies * len(text.split())
    assert words_by_source["b"] == pytest.approx(2 * words_by_source["a"], rel=0.1)
    assert to_sorted_tuples(tokens_df, "doc_id") == to_sorted_tuples(mixed_df, "doc_id")
    assert tokens_df.filter("NOT round_trips OR n_tokens = 0").count() == 0


def test_empty_input_produces_empty_output(spark, data_dir, tmp_path):
    results = run_stages(spark, frame(spark, SCHEMA), data_dir, tmp_path)
    assert [df.count() for df in results] == [0] * 5


def test_language_filter_without_labels_drops_only_texts_with_no_letters(
    spark, data_dir
):
    docs_df = frame(spark, SCHEMA, [(1, "words", None, "a"), (2, "12", None, "a")])
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, data_dir)
    assert to_sorted_tuples(filtered_df, "doc_id") == [(1,)]


@pytest.mark.parametrize(
    "codes", [["en"], ["en", "zh"]], ids=["one language", "two languages"]
)
def test_language_filter_drops_texts_in_unknown_script(spark, data_dir, codes):
    # Synthetic words; one of the Cyrillic texts is deliberately mislabelled.
    scripts = {
        "en": list("abcdefg"),
        "zh": list("的一是不了人我在"),
        "ru": list("напостов"),
    }
    rows = [
        (n, generate_text(n, 30, scripts[code]), code, "a")
        for code in codes
        for n in range(40)
    ]
    rows.append((50, generate_text(50, 30, scripts["en"]) + " нет", None, "a"))
    cyrillic_rows = [
        (60, generate_text(60, 30, scripts["ru"]), code, "a") for code in (None, "en")
    ]
    docs_df = frame(spark, SCHEMA, rows + cyrillic_rows)
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, data_dir)
    assert Counter(to_sorted_tuples(filtered_df)) == Counter(rows)


def test_end_to_end_run_excludes_low_quality_and_duplicate_documents(spark):
    data_dir = get_sample_dir("sf0.001")
    output_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            corpus_pipeline.run(spark, data_dir), "doc_id"
        )
    }
    texts = [
        doc["text"]
        for doc in read_raw_rows(data_dir, "documents")
        if doc["doc_id"] in output_ids
    ]
    low_quality_ids = {
        row["doc_id"]
        for row in read_raw_rows(data_dir, "labels")
        if row["quality"] == 0
    }
    assert len(set(texts)) == len(texts) > 100 and not output_ids & low_quality_ids
