import random
import re
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from loanmart.llm import mixing, queries
from tests.llm.support import frame, get_physical_plan
from tests.support import get_sample_dir, to_sorted_tuples

SCHEMA = "doc_id long, source string, text string"
CYCLE = (1, 2, 3)


def reference_apportionment(
    votes: list[int], caps: list[int], total_seats: int
) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(min(total_seats, sum(caps))):
        eligible_parties = (n for n in range(len(votes)) if seats[n] < caps[n])
        seats[
            max(
                eligible_parties,
                key=lambda n: (Fraction(votes[n], 2 * seats[n] + 1), -n),
            )
        ] += 1
    return seats


def get_totals_by_source(mixed_df) -> dict:
    totals = mixed_df.groupBy("source", "target").agg(F.sum("taken")).collect()
    return {source: (target, taken) for source, target, taken in totals}


def test_apportion_matches_sequential_sainte_lague_reference(spark):
    rng, rows, expected = random.Random(1), [], []
    for election in range(300):
        num_parties = rng.randint(1, 9)
        votes = [rng.choice([1, 1, 2, 3, 50, 1000]) for _ in range(num_parties)]
        caps = [rng.choice([0, 1, 5, 40, 10**6]) for _ in range(num_parties)]
        total_seats = rng.choice([0, 1, 2, 7, 30, 500])
        rows += [
            (election, n, votes[n], caps[n], total_seats) for n in range(num_parties)
        ]
        expected += [
            (election, *allocation)
            for allocation in enumerate(
                reference_apportionment(votes, caps, total_seats)
            )
        ]
    votes_df = frame(
        spark, "election int, party int, votes long, cap long, house long", rows
    )
    seats_df = mixing.apportion(votes_df, ["election"], "party")
    assert to_sorted_tuples(seats_df, "election", "party", "seats") == expected


def test_redistributes_excess_budget_from_capped_sources(either_mode):
    # Sources sort by code point (B, a, é, null), so the weights are 1, 2, 3, 1. There are 140 words.
    sizes_by_source = {"B": [50, 50], "a": [15], "é": [2, 3], None: [20]}
    doc_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(n, source, "w\t" * size) for n, (source, size) in enumerate(doc_sizes)]
    mixed_df = mixing.mix(
        frame(either_mode, SCHEMA, rows), mixing.cycling_weights(CYCLE)
    )
    assert get_totals_by_source(mixed_df) == {
        "B": (40, 40),
        "a": (45, 45),
        "é": (15, 15),
        None: (40, 40),
    }


def test_large_mix_meets_targets_evenly_and_deterministically(spark):
    source = when(col("id") % 3 > 0, "hot").when(col("id") % 2 == 0, "a").otherwise("b")
    docs_df = spark.range(6000).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    size = pmod(xxhash64("doc_id"), lit(5000))
    weights = mixing.fixed_weights({"hot": 1, "a": 2, "b": 2.5})
    mixed_df = mixing.mix(docs_df, weights, size)
    for target, taken in get_totals_by_source(mixed_df).values():
        assert abs(taken - target) <= 2048

    rows = mixed_df.where("size > 0").collect()
    copy_counts = Counter((row.source, row.copies) for row in rows)
    assert set(copy_counts) == {
        ("hot", 0),
        ("hot", 1),
        ("a", 2),
        ("a", 3),
        ("b", 2),
        ("b", 3),
    }
    assert sum(row.taken % row.size > 0 for row in rows) < 0.03 * len(rows)
    assert to_sorted_tuples(
        mixing.mix(docs_df.repartition(5), weights, size)
    ) == to_sorted_tuples(mixed_df)
    assert to_sorted_tuples(
        mixing.mix(docs_df, weights, size, seed=1)
    ) != to_sorted_tuples(mixed_df)


def test_sources_without_weight_or_words_are_not_sampled(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, "b", "x y"),
        (3, "c", " "),
    ]
    docs_df = frame(spark, SCHEMA, rows).withColumns(
        {"size": lit("old"), "target": lit(0)}
    )
    mixed_df = mixing.mix(
        docs_df, mixing.fixed_weights({"a": 1, "c": 1}), budget_share=10
    )
    assert to_sorted_tuples(
        mixed_df, "doc_id", "size", "source_size", "target", "taken", "copies"
    ) == [
        (None, 0, 4, 12, 0, 0),
        (1, 2, 4, 12, 6, 3),
        (1, 2, 4, 12, 6, 3),
        (2, 2, 2, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_mix_handles_empty_corpus(spark, rows):
    mixed_df = mixing.mix(frame(spark, SCHEMA, rows), mixing.cycling_weights(CYCLE))
    assert to_sorted_tuples(mixed_df, "target", "taken") == [(0, 0)] * len(rows)


def test_source_mix_query_approximates_targets_without_python_udfs(spark):
    mixed_df = queries.source_mix(spark, get_sample_dir("sf0.001"))
    totals = get_totals_by_source(mixed_df)
    total_words = mixed_df.agg(F.sum("size")).first()[0]
    weights = [CYCLE[n % 3] for n in range(len(totals))]
    for weight, (_, (target, taken)) in zip(weights, sorted(totals.items())):
        assert target == pytest.approx(total_words * weight / sum(weights), rel=0.05)
        assert taken == pytest.approx(target, rel=0.002)
    assert mixed_df.where("taken > 3 * size OR taken < 0").count() == 0
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))


def test_null_keys_and_duplicate_rows_do_not_skew_shards(spark, monkeypatch):
    quotas_spy = Mock(wraps=mixing._shard_quotas)
    monkeypatch.setattr(mixing, "_shard_quotas", quotas_spy)
    docs_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id",
        "'web' AS source",
        "IF(id % 3 = 1, 7, 1 + id % 500) AS words",
    )
    weights = mixing.fixed_weights({"web": 1})
    mixed_df = mixing.mix(
        docs_df, weights, size=col("words"), budget_share=0.5, block_tokens=1
    )
    shard_sizes = quotas_spy.call_args.args[0].groupBy("shard").sum("rows").collect()
    assert max(row_count for _, row_count in shard_sizes) < 9_000

    rows = mixed_df.select("size", "taken", "target").collect()
    assert len(rows) == 90_000 and all(0 <= row.taken <= row.size for row in rows)
    assert 2 * rows[0].target == sum(row.size for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, abs=1)
