"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
The classifier for two closely related languages is trained only on their texts, so it learns the
features that distinguish them. Each classifier is trained in its own task, on a bounded sample, by
dual coordinate descent (Hsieh et al., ICML 2008). Prediction uses full texts and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    lit,
    regexp_replace,
    row_number,
    when,
)

from loanmart.llm.common import sanitize_text, uniform, value_udf
from loanmart.runtime import repartition_if_underparallelized

UNDETERMINED = "und"
OTHER_FAMILY = "other"

# Language families and the ISO 639 codes of their members.
FAMILIES = {
    "austronesian": ["id", "jv", "ms", "su", "tl"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "iranian": ["fa", "ku", "ps", "tg"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "semitic": ["am", "ar", "he", "mt"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
}

# With one weight per hash bucket per classifier, these two limits cap the model at 128 MB.
MAX_CLASSIFIERS = 1024
_BUCKET_BITS = 15
# Pair count is quadratic in family size, so unlisted languages are split into small families.
_UNLISTED_PER_FAMILY = 8
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_WORDS = (1, 4)
_EPOCHS = 8
_ERROR_COST = 2.0
# Slope of the sigmoid that maps a margin to a confidence: a margin of 1 gives 0.95.
_MARGIN_SLOPE = 3.0
# A letter is rare in a language if it occurs in only one text, or in at most this fraction of them.
_RARE_LETTER_SHARE = 0.001
# Rare letters whose combined weight share is below this are noise, e.g. from a mislabelled text.
_STRAY_LETTER_WEIGHT = 0.05


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes; a positive margin favours the pair's first class."""

    classes: Sequence[str]
    pairs: np.ndarray
    weights: np.ndarray

    def decide(self, buckets: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the largest minimum pairwise margin, and its confidence."""
        margins = values @ self.weights.take(buckets, axis=0)
        min_margins = np.full(len(self.classes), np.inf, np.float32)
        np.minimum.at(min_margins, self.pairs[0], margins)
        np.minimum.at(min_margins, self.pairs[1], -margins)
        best_idx = min_margins.argmax()
        return (
            self.classes[best_idx],
            float(1 + np.tanh(_MARGIN_SLOPE / 2 * min_margins[best_idx])) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, letters: str | None) -> tuple[str | None, str, float]:
        if letters is None or not self.within:
            return None, UNDETERMINED, 0.0
        features = _extract_ngram_features(letters)
        family, family_confidence = self.families.decide(*features)
        language, confidence = self.within[family].decide(*features)
        return family, language, family_confidence * confidence


def fit(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_texts_per_language: int = 1000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``max_texts_per_language`` distinct full texts per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated. Languages are
    grouped by ``group_into_families``; about 190 fit within ``MAX_CLASSIFIERS``, and more raise a
    ``ValueError``. If there are no valid rows, the model labels every text as undetermined.
    """
    valid_df = labelled_df.select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).filter(col("lang").isNotNull() & has_letter("text"))
    counts_df = valid_df.groupBy("lang").agg(approx_count_distinct("text"))
    sizes = dict(counts_df.limit(MAX_CLASSIFIERS + 2).collect())

    family_members = group_into_families(sizes, families)
    # One class-to-languages map per one-vs-one classifier; each pair is two lists of languages.
    class_maps = [
        family_members,
        *({code: [code] for code in codes} for codes in family_members.values()),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"over {MAX_CLASSIFIERS} pairs to tell apart; give smaller families"
        )

    weights = _train_machines(
        _sample_per_language(valid_df, sizes, max_texts_per_language), class_pairs
    )
    classifiers = []
    for class_map in class_maps:
        pairs = np.array(np.triu_indices(len(class_map), 1))
        pair_weights, weights = np.split(weights, [pairs.shape[1]])
        classifiers.append(
            OneVsOneClassifier(
                list(class_map), pairs, np.ascontiguousarray(pair_weights.T)
            )
        )
    return LanguageModel(classifiers[0], dict(zip(family_members, classifiers[1:])))


def group_into_families(
    codes: Iterable[str], families: Mapping[str, Sequence[str]] = FAMILIES
) -> dict[str, list[str]]:
    """Group language codes by family, ordering both families and members by language code.

    A tag such as ``pt-BR`` or ``SR_Latn`` is a separate language in the family of its primary
    subtag. Unlisted languages are assigned to ``other``, ``other-2`` and so on, eight per family.
    """
    known_families = {
        code: family for family, members in families.items() for code in members
    }
    family_by_code = {
        code: known_families.get(code)
        or known_families.get(re.split("[-_]", code)[0].lower())
        for code in sorted(codes)
    }
    unlisted = [code for code, family in family_by_code.items() if family is None]
    for group_number, group in enumerate(batched(unlisted, _UNLISTED_PER_FAMILY), 1):
        name = OTHER_FAMILY if group_number == 1 else f"{OTHER_FAMILY}-{group_number}"
        family_by_code |= dict.fromkeys(group, name)
    grouped: dict[str, list[str]] = {}
    for code, family in family_by_code.items():
        grouped.setdefault(family, []).append(code)
    return grouped


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text: str = "text", into: str = "language"
) -> DataFrame:
    """Add or replace the struct column ``into`` with ``family``, ``lang`` and ``score`` (0 to 1).

    Only the text column is used. Text that is null or has no letters is labelled ``und`` with
    score 0. Ties are broken by language code. All rows are preserved, including duplicates.
    """
    predict_udf = value_udf(model.predict, "family string, lang string, score double")
    return docs_df.withColumn(
        into, predict_udf(when(has_letter(text), _extract_letters(text)))
    )


def fit_alphabets(
    labelled_df: DataFrame, text: str = "text", lang: str = "lang"
) -> dict[str, str]:
    """Learn each language's lowercase alphabet from all of its texts, excluding noise letters."""
    letters_udf = value_udf(
        lambda value: list(filter(str.isalpha, set(value.lower()))), "array<string>"
    )
    valid_df = repartition_if_underparallelized(
        labelled_df.filter(col(lang).isNotNull())
    )
    letters_df = valid_df.select(
        col(lang).cast("string"), letters_udf(sanitize_text(text))
    ).toDF("lang", "signs")
    # Each text splits a weight of 1 across its distinct letters, so weights sum to the text count.
    exploded_df = letters_df.selectExpr(
        "lang", "try_divide(1, size(signs)) AS weight", "explode(signs) AS sign"
    )
    counts_df = exploded_df.groupBy("lang", "sign").agg(
        count("*").alias("texts"), F.sum("weight").alias("weight")
    )
    lang_window = Window.partitionBy("lang")
    counts_df = counts_df.withColumn(
        "total", F.round(F.sum("weight").over(lang_window))
    )
    is_rare = col("texts") <= greatest(col("total") * _RARE_LETTER_SHARE, lit(1))
    is_negligible = (
        F.sum(when(is_rare, col("weight"))).over(lang_window)
        < col("total") * _STRAY_LETTER_WEIGHT
    )
    alphabet_df = counts_df.withColumn("stray", is_rare & is_negligible).filter(
        "NOT stray"
    )
    return dict(
        alphabet_df.groupBy("lang").agg(concat_ws("", collect_list("sign"))).collect()
    )


def language_confidence(
    model: LanguageModel, alphabets: Mapping[str, str], text: str = "text"
) -> Column:
    """Return a struct of the text's ``score`` (see ``identify_language``) and ``known_share``.

    The score is relative to the trained languages, one of which is always predicted.
    ``known_share`` is the fraction of the text's letters that are in the predicted language's
    alphabet, so it does not depend on the other candidates.
    """
    code_points = {
        code: np.array([ord(char) for char in alphabet])
        for code, alphabet in alphabets.items()
    }

    def score_text(letters: str | None) -> tuple[float, float]:
        _, code, score = model.predict(letters)
        if letters is None or code not in code_points:
            return score, 0.0
        counts = np.bincount(
            np.frombuffer(letters.lower().encode("utf-32-le"), np.uint32)
        )
        total = sum(
            counts[code_point]
            for code_point in np.flatnonzero(counts)
            if chr(code_point).isalpha()
        )
        return score, float(
            counts[code_points[code][code_points[code] < len(counts)]].sum()
            / max(total, 1)
        )

    score_udf = value_udf(score_text, "score double, known_share double")
    return score_udf(when(has_letter(text), _extract_letters(text)))


def has_letter(text: str) -> Column:
    return sanitize_text(text).rlike(r"\p{L}")


def _extract_letters(text: str) -> Column:
    """Replace each run of non-letters, such as digits and punctuation, with a single space."""
    return regexp_replace(sanitize_text(text), r"[^\p{L}\p{M}]+", " ")


def _extract_ngram_features(letters: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: n-gram hash buckets and square-rooted relative frequencies."""
    code_points = np.frombuffer(
        f" {letters.strip().lower()} ".encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros_like(code_points)
    counts = np.zeros(1 << _BUCKET_BITS, np.int32)
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (
            hashes[: len(code_points) - offset] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        np.add.at(counts, hashes >> (32 - _BUCKET_BITS), np.int32(1))
    buckets = np.flatnonzero(counts > 0)
    bucket_counts = counts[buckets].astype(np.float32)
    return buckets, np.sqrt(bucket_counts / bucket_counts.sum())


def _sample_per_language(
    valid_df: DataFrame, sizes: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample each language's lowest-hash distinct texts, pre-filtering to reduce the shuffle."""
    rates = (
        when(col("lang") == code, 1.5 * limit / size) for code, size in sizes.items()
    )
    candidates_df = valid_df.filter(
        uniform("text") < coalesce(*rates, lit(0.0))
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(uniform("text"), "text")
    )
    return candidates_df.withColumn("place", rank).filter(col("place") <= limit)


def _train_machines(
    sample: DataFrame, duels: Sequence[tuple[list[str], list[str]]]
) -> np.ndarray:
    """Train a binary SVM for each class pair in ``duels`` and return one weight row per pair."""
    weights = np.zeros((len(duels), 1 << _BUCKET_BITS), np.float32)
    if not duels:
        return weights
    pair_labels = [
        {"duel": pair_id, "lang": code, "sign": label}
        for pair_id, pair in enumerate(duels)
        for label, codes in zip((1, -1), pair)
        for code in codes
    ]
    examples_udf = value_udf(
        _build_training_examples, "array<struct<buckets binary, values binary>>"
    )
    examples_df = sample.select(
        "lang", "place", examples_udf(_extract_letters("text")).alias("examples")
    ).join(
        broadcast(
            sample.sparkSession.createDataFrame(pa.Table.from_pylist(pair_labels))
        ),
        "lang",
    )
    grouped_by_pair = examples_df.repartitionById(
        len(duels), col("duel").cast("int")
    ).groupBy("duel")
    for row in grouped_by_pair.applyInArrow(
        _train_binary_svm, "duel long, weights binary"
    ).collect():
        weights[row.duel] = np.frombuffer(row.weights, np.float32)
    return weights


def _build_training_examples(letters: str) -> list[tuple[bytes, bytes]]:
    """Extract features from the full text, and from excerpts to improve accuracy on short inputs.

    Unlike raw text, the features have a bounded size, so a classifier's examples fit in one task.
    """
    words = letters.split()
    excerpts = (" ".join(words[len(words) // (n + 1) :][:n]) for n in _EXCERPT_WORDS)
    features = map(_extract_ngram_features, (letters, *excerpts))
    return [
        (buckets.astype(np.uint16).tobytes(), values.tobytes())
        for buckets, values in features
    ]


def _train_binary_svm(texts: pa.Table) -> pa.Table:
    """Fit the weights that minimise the squared hinge loss on one class pair's examples."""
    examples = [
        (
            row["sign"],
            np.frombuffer(e["buckets"], np.uint16),
            np.frombuffer(e["values"], "f4"),
        )
        for row in texts.sort_by(
            [("lang", "ascending"), ("place", "ascending")]
        ).to_pylist()
        for e in row["examples"]
    ]

    # Balance the classes by penalising errors on the minority class more heavily.
    labels = [label for label, _, _ in examples]
    ridge = {
        label: labels.count(label) / (len(labels) * _ERROR_COST) for label in (1, -1)
    }
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            label, buckets, values = examples[i]
            gradient = (
                label * float(values @ weights[buckets]) - 1 + ridge[label] * duals[i]
            )
            if step := max(-gradient / (1 + ridge[label]), -duals[i]):
                duals[i] += step
                weights[buckets] += label * step * values
    return pa.table({"duel": texts["duel"][:1], "weights": [weights.tobytes()]})
