"""Detect license notices in text using the Dice coefficient over word bigrams.

For sets of bigrams S and T, Dice is 2|S ∩ T| / (|S| + |T|). A passage can reach the threshold t
only if it shares at least t|T| / (2 - t) bigrams with the template T. This bound prunes templates
twice: first by the document's overlap with all templates combined, then by its overlap with each
one. Each remaining template is compared with every passage that starts and ends on one of its
bigrams and has at most (2 - t)|T| / t distinct bigrams. No other passage can both score higher and
reach t, so notices are found at any position, even if truncated, extended or wrapped differently.

The scan is a single projection of built-in functions, with no shuffle, join or Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_max,
    array_position,
    col,
    concat,
    element_at,
    exists,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loanmart.llm.common import sanitize_text
from loanmart.llm.license_templates import TEMPLATES

_VERSION_SUFFIX_PATTERN = re.compile(r"\bv?\d+\W*$", re.IGNORECASE)
_MAX_ARRAY_LENGTH = (1 << 31) - 16


def detect_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.85,
    text: str = "text",
    into: str = "licenses",
) -> DataFrame:
    """Add or replace the column ``into`` with the license matches in each full text, best first.

    ``templates`` contains (license name, template text) pairs. Matching ignores case, punctuation,
    whitespace and the "licence"/"license" spelling. Each match has ``license``, ``dice`` and the
    passage's 1-based ``first_word`` and ``last_word``. Each template yields its best passage, with
    ties broken by earliest end and then shortest length. Overlapping passages are resolved by
    highest Dice score, then longest passage, then template order.

    If a template ends in a version number, a passage missing that number is scored as at least as
    long as the template, so "LGPL-2.0" cannot match "LGPL-2.1" by omitting its last digit.

    Null, empty and single-word texts have no matches. All rows are preserved, including duplicates.
    """
    compiled = _compile_templates(docs_df.sparkSession, templates)
    template_array = array(
        *(_template_literal(*entry, threshold) for entry in enumerate(compiled))
    )
    all_bigrams = _long_literals(
        {bigram for template in compiled for bigram in template.bigrams}
    )

    def prune_templates(known_bigrams: Column) -> Column:
        return F.filter(
            template_array,
            lambda template: (F.size(known_bigrams) >= template["least_shared"])
            & (
                F.size(array_intersect(template["bigrams"], known_bigrams))
                >= template["least_shared"]
            ),
        )

    # Stage the bigrams in the output column to avoid colliding with the caller's column names.
    bigrams = col(f"`{into}`")
    known_bigrams = expr(
        f"array_distinct(filter(`{into}`, bigram -> bigram IN ({all_bigrams})))"
    )
    passages = transform(
        _let(known_bigrams, prune_templates), lambda t: _best_passage(bigrams, t)
    )
    matches = _let(
        F.filter(passages, lambda passage: passage["dice"] >= threshold),
        _resolve_overlaps,
    )
    return docs_df.withColumn(into, _bigram_hashes(sanitize_text(text))).withColumn(
        into, matches
    )


def _bigram_hashes(text: Column) -> Column:
    """Return the hash of each word bigram in the normalised text, in order."""

    def hash_bigrams(words: Column) -> Column:
        count = greatest(F.size(words) - 1, lit(0))
        first_words = F.slice(words, 1, count)
        second_words = F.slice(words, 2, count)
        return zip_with(
            first_words, second_words, lambda first, second: xxhash64(first, second)
        )

    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return _let(regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0), hash_bigrams)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[Row]:
    """Compute each template's bigram hashes with the same expression used for documents."""
    template_texts = lit([template_text for _, template_text in templates]).cast(
        "array<string>"
    )
    hashes = (
        spark.sql("SELECT 1")
        .select(transform(template_texts, _bigram_hashes))
        .first()[0]
    )
    if not hashes or not all(hashes):
        raise ValueError("a scan needs templates, each of at least two words")
    return [
        Row(
            license=name,
            bigrams=bigrams,
            versioned=bool(_VERSION_SUFFIX_PATTERN.search(template_text)),
        )
        for (name, template_text), bigrams in zip(templates, hashes)
    ]


def _template_literal(index: int, template: Row, threshold: float) -> Column:
    distinct_bigrams = set(template.bigrams)
    max_size = (
        (2 - threshold) * len(distinct_bigrams) / threshold
        if threshold > 0
        else _MAX_ARRAY_LENGTH
    )
    return struct(
        lit(template.license).alias("license"),
        lit(-index).alias("precedence"),
        expr(f"array({_long_literals(distinct_bigrams)})").alias("bigrams"),
        lit(template.bigrams[-1] if template.versioned else None)
        .cast("long")
        .alias("version"),
        lit(int(min(max_size + 1e-9, _MAX_ARRAY_LENGTH))).alias("largest"),
        lit(threshold * len(distinct_bigrams) / (2 - threshold) - 1e-9).alias(
            "least_shared"
        ),
    )


def _best_passage(bigrams: Column, template: Column) -> Column:
    """Return the most similar passage that starts and ends on one of the template's bigrams.

    A single pass maintains a list of distinct bigrams, most recent first. Its prefixes are the
    bigram sets of all passages ending at the current position, however many repeats they contain.
    """
    template_bigrams = template["bigrams"]
    version = template["version"]

    def to_entry(bigram: Column, index: Column) -> Column:
        is_shared = array_contains(template_bigrams, bigram)
        return struct(
            bigram.alias("bigram"),
            (index + 1).alias("place"),
            is_shared.alias("shared"),
        )

    def find_best_prefix(recent: Column) -> Column:
        prefix_sizes = transform(recent, lambda x, i: when(x["shared"], i + 1))

        def score_prefix(size: Column, i: Column) -> Column:
            version_matches = version.isNull() | array_position(
                recent["bigram"], version
            ).between(1, size)
            effective_size = when(version_matches, size).otherwise(
                greatest(size, F.size(template_bigrams))
            )
            start = element_at(recent, size)["place"]
            return struct(
                (2 * (i + 1) / (effective_size + F.size(template_bigrams))).alias(
                    "dice"
                ),
                start.alias("start"),
                (recent[0]["place"] - start + 1).alias("length"),
            )

        return array_max(
            transform(
                F.filter(prefix_sizes, lambda size: size.isNotNull()), score_prefix
            )
        )

    def update_state(state: Column, entry: Column) -> Column:
        def select_best(candidate: Column) -> Column:
            return when(candidate["dice"] > state["best"]["dice"], candidate).otherwise(
                state["best"]
            )

        def build_state(recent: Column) -> Column:
            best = _let(when(entry["shared"], find_best_prefix(recent)), select_best)
            return struct(recent.alias("recent"), best.alias("best"))

        other_entries = F.filter(
            state["recent"], lambda x: x["bigram"] != entry["bigram"]
        )
        return _let(
            F.slice(concat(array(entry), other_entries), 1, template["largest"]),
            build_state,
        )

    def to_passage(state: Column) -> Column:
        best = state["best"]
        # Field order matters: passages are ranked by struct comparison.
        return struct(
            best["dice"].alias("dice"),
            best["length"].alias("length"),
            template["precedence"].alias("precedence"),
            best["start"].alias("start"),
            template["license"].alias("license"),
        )

    initial_state = struct(
        array()
        .cast("array<struct<bigram long, place int, shared boolean>>")
        .alias("recent"),
        expr("named_struct('dice', -1D, 'start', 0, 'length', 0)").alias("best"),
    )
    return aggregate(
        transform(bigrams, to_entry), initial_state, update_state, to_passage
    )


def _resolve_overlaps(passages: Column) -> Column:
    def get_end(passage: Column) -> Column:
        return passage["start"] + passage["length"]

    def has_no_better_overlap(passage: Column) -> Column:
        return ~exists(
            passages,
            lambda other: (other > passage)
            & (other["start"] < get_end(passage))
            & (passage["start"] < get_end(other)),
        )

    def to_match(passage: Column) -> Column:
        return struct(
            passage["license"].alias("license"),
            passage["dice"].alias("dice"),
            passage["start"].alias("first_word"),
            get_end(passage).alias("last_word"),
        )

    return transform(
        sort_array(F.filter(passages, has_no_better_overlap), asc=False), to_match
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a nested lambda uses it."""
    return transform(array(value), body)[0]


def _long_literals(numbers: set[int]) -> str:
    return ", ".join(f"{number}L" for number in sorted(numbers))
