from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from loanmart.llm import language, queries
from tests.llm.support import (
    collect_ordered_by_id,
    frame,
    get_physical_plan,
    generate_text,
    make_documents_df,
)
from tests.support import read_raw_rows, get_sample_dir, to_sorted_tuples

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages; the first three differ by a single syllable.
NORDIC_SYLLABLES = "sk og det en er til fra som har ikke var med".split()
SYLLABLES_BY_LANGUAGE = {
    "da": [*NORDIC_SYLLABLES, "øj"],
    "nb": [*NORDIC_SYLLABLES, "øy"],
    "sv": [*NORDIC_SYLLABLES, "öj"],
    "ru": "на по ст ов то не ра ли".split(),
    "zh": list("的一是不了人我在"),
}


def make_corpus(seeds: range) -> list[tuple]:
    return [
        (seed * 10 + index, generate_text(seed * 10 + index, 60, syllables), code)
        for seed in seeds
        for index, (code, syllables) in enumerate(SYLLABLES_BY_LANGUAGE.items())
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "xx"),
        (None, "123", "yy"),
        (None, "no language", None),
    ]
    return language.fit(frame(spark, SCHEMA, make_corpus(range(60)) * 2 + invalid_rows))


def test_fit_trains_family_and_within_family_classifiers(model):
    assert sorted(model.families.classes) == ["germanic", "other", "slavic"]
    assert model.within["germanic"].classes == ["da", "nb", "sv"]
    assert model.within["germanic"].weights.shape[1] == 3


def test_regional_tags_map_to_base_language_family():
    assert language.group_into_families(
        ["pt-BR", "pt", "SR_Latn", "hr", "zh-TW", ""]
    ) == {
        "romance": ["pt", "pt-BR"],
        "slavic": ["SR_Latn", "hr"],
        "other": ["", "zh-TW"],
    }


def test_fit_splits_unlisted_languages_into_small_families(spark):
    # Synthetic languages, each sharing half of its characters with the next.
    scripts = {f"x{n}": [chr(0x4E00 + 3 * n + k) for k in range(6)] for n in range(50)}

    def make_corpus_df(seeds: range):
        rows = [
            (n, generate_text(n, 30, chars), code)
            for n in seeds
            for code, chars in scripts.items()
        ]
        return frame(spark, SCHEMA, rows)

    multilingual_model = language.fit(make_corpus_df(range(6)))
    assert [len(family.classes) for family in multilingual_model.within.values()] == [
        8
    ] * 6 + [2]
    predictions_df = language.identify_language(
        make_corpus_df(range(10, 12)), multilingual_model
    )
    assert predictions_df.filter("language.lang = lang").count() >= 97


def test_distinguishes_related_languages_on_held_out_texts(spark, model):
    predictions_df = language.identify_language(
        frame(spark, SCHEMA, make_corpus(range(100, 140))), model
    )
    assert predictions_df.filter("language.lang = lang").count() >= 0.97 * 200
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_russian = (
        generate_text(1, 2000, SYLLABLES_BY_LANGUAGE["da"])
        + " "
        + generate_text(2, 100_000, SYLLABLES_BY_LANGUAGE["ru"])
    )
    docs_df = make_documents_df(
        spark, [None, "", " 12 ?! ́", "我", mostly_russian.upper()]
    )
    predictions = collect_ordered_by_id(
        language.identify_language(docs_df.withColumn("language", lit("old")), model),
        "language",
    )
    assert [row.lang for row in predictions] == ["und", "und", "und", "zh", "ru"]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert all(0.5 < row.score <= 1 for row in predictions[3:])


def test_training_sample_is_capped_and_ignores_order_and_duplicates(spark, monkeypatch):
    train_spy = Mock(wraps=language._train_machines)
    monkeypatch.setattr(language, "_train_machines", train_spy)
    rows = make_corpus(range(200))
    baseline_model = language.fit(frame(spark, SCHEMA, rows), max_texts_per_language=40)
    refit_model = language.fit(
        frame(spark, SCHEMA, rows[::-1] * 2), max_texts_per_language=40
    )
    assert (baseline_model.families.weights == refit_model.families.weights).all()
    sample_df = train_spy.call_args.args[0]
    assert to_sorted_tuples(sample_df.groupBy("lang").count()) == [
        (code, 40) for code in sorted(SYLLABLES_BY_LANGUAGE)
    ]


def test_fit_handles_single_language_and_empty_input(spark):
    docs_df = frame(spark, SCHEMA, [(1, "words", "en")] * 2)
    monolingual_model = language.fit(docs_df)
    empty_model = language.fit(docs_df.limit(0))
    assert (
        to_sorted_tuples(
            language.identify_language(docs_df, monolingual_model), "language.lang"
        )
        == [("en",)] * 2
    )
    assert (
        to_sorted_tuples(
            language.identify_language(docs_df, empty_model), "language.lang"
        )
        == [("und",)] * 2
    )
    assert language.identify_language(docs_df.limit(0), monolingual_model).count() == 0


def test_document_languages_query_is_accurate_on_held_out_split(spark):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_raw_rows(get_sample_dir(), "documents")
    }
    predictions = queries.document_languages(spark, get_sample_dir()).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.15 < len(is_correct) / len(predictions) < 0.25
    )
    assert sum(is_correct) >= 0.98 * len(is_correct)
