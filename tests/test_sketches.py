"""Check that approximate queries stay within their error bounds relative to exact results."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from loanmart.analytics import queries, sketches
from tests.support import run_reference_query, get_sample_dir


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs.get(request.param) or get_sample_dir("sf0.1")


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list, all=[])
    loans = run_reference_query(data_dir, "silver_loans")
    for row in loans.select(["snapshot_date", "customer_id", "loan_id"]).to_pylist():
        for period in (
            str(row["snapshot_date"])[:7],
            str(row["snapshot_date"])[:4],
            "all",
        ):
            rows_by_period[period].append(row)

    estimates = queries.approx_distinct_customers(spark, data_dir).collect()
    assert sorted(row.period_name for row in estimates) == sorted(rows_by_period)
    for period, row_count, *approx_counts in estimates:
        assert row_count == len(rows_by_period[period])
        for estimate, column in zip(
            approx_counts, ["customer_id", "loan_id"], strict=True
        ):
            exact_count = len({row[column] for row in rows_by_period[period]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    features = run_reference_query(data_dir, "gold_features")
    estimates = queries.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 175
    for feature in features.column_names[1:]:
        values = sorted(features[feature].drop_null().to_pylist())
        rows = sorted(
            (row for row in estimates if row.feature == feature),
            key=lambda row: row.pct,
        )
        assert [row.value_count for row in rows] == [len(values)] * 7
        if not values:
            assert [row.estimate for row in rows] == [None] * 7
            continue
        assert [row.estimate for row in rows] == sorted(row.estimate for row in rows)
        for row in rows:
            min_rank = bisect.bisect_left(values, row.estimate) + 1
            max_rank = bisect.bisect_right(values, row.estimate)
            tolerance = 0.005 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(values) * row.pct / 100
                <= max_rank + tolerance
            )


def assert_heavy_hitters_match(heavy_hitters, exact_counts):
    total = exact_counts.total()
    assert {c for c, count in exact_counts.items() if count >= 0.005 * total} <= {
        r[0] for r in heavy_hitters
    }
    for customer_id, estimate, total_rows in heavy_hitters:
        assert exact_counts[customer_id] >= 0.004 * total
        assert abs(estimate - exact_counts[customer_id]) <= 0.001 * total
        assert total_rows == total


def test_finds_all_heavy_hitters(spark, data_dir):
    customer_ids = (
        run_reference_query(data_dir, "silver_loans")["customer_id"]
        .drop_null()
        .to_pylist()
    )
    heavy_hitters = queries.approx_heavy_customers(spark, data_dir).collect()
    assert_heavy_hitters_match(heavy_hitters, Counter(customer_ids))


@pytest.mark.parametrize("partitions", [2, 300])
def test_heavy_hitters_at_threshold_boundaries(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", partitions > 2)
    row_id = col("id")
    customer_id = (
        when(row_id < 1000, "at the limit")
        .when(row_id < 1799, "below")
        .otherwise(row_id.cast("string"))
    )
    loans_df = (
        session.range(200_000)
        .repartition(partitions, row_id)
        .select(customer_id.alias("customer_id"))
    )
    exact_counts = Counter(loans_df.toArrow()["customer_id"].to_pylist())
    assert_heavy_hitters_match(
        sketches.heavy_hitter_customers(loans_df).collect(), exact_counts
    )
