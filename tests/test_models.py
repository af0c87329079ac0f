"""Validate the models against exact NumPy reference solutions and held-out outcomes."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, lit

from loanmart.analytics import distributions
from loanmart.models import anomalies, baseline, monitoring, queries
from loanmart.models.segments import Segmentation
from loanmart.runtime import run_concurrently
from loanmart.schemas import FEATURES, SILVER_LOANS
from loanmart.sources.tables import Table
from tests.support import run_reference_query, get_sample_dir, to_sorted_tuples

CUTOFF = date(2025, 1, 1)
FEATURE_NAMES = list(FEATURES)


class ReferenceBaseline:
    """Reference L2-regularized logistic regression, fit to its unique optimum by Newton's method."""

    def __init__(self, train_pdf: pd.DataFrame, penalty: float = baseline.PENALTY):
        self.centers, self.spreads = compute_scaler_params(train_pdf)
        x = np.column_stack([self.standardized(train_pdf), np.ones(len(train_pdf))])
        ridge = np.diag([2 * penalty] * len(FEATURE_NAMES) + [0])
        self.weights = np.zeros(x.shape[1])
        for _ in range(40):
            p = 1 / (1 + np.exp(-x @ self.weights))
            gradient = (
                x.T @ (p - train_pdf.label.to_numpy()) / len(x) + ridge @ self.weights
            )
            self.weights -= np.linalg.solve(
                (x.T * p * (1 - p)) @ x / len(x) + ridge, gradient
            )

    def standardized(self, pdf: pd.DataFrame) -> np.ndarray:
        return standardized(pdf, self.centers, self.spreads)

    def score(self, pdf: pd.DataFrame) -> np.ndarray:
        return 1 / (
            1 + np.exp(-self.standardized(pdf) @ self.weights[:-1] - self.weights[-1])
        )


def compute_signed_logs(pdf: pd.DataFrame) -> np.ndarray:
    values = pdf[FEATURE_NAMES].to_numpy(dtype=float)
    return np.sign(values) * np.log1p(np.abs(values))


def compute_scaler_params(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    logs = compute_signed_logs(pdf)
    has_variance = np.nanmin(logs, axis=0) < np.nanmax(logs, axis=0)
    return np.nanmean(logs, axis=0), np.nanstd(logs, axis=0) * has_variance


def standardized(
    pdf: pd.DataFrame, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    return np.nan_to_num(
        (compute_signed_logs(pdf) - means) / np.where(stddevs > 0, stddevs, np.nan)
    )


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def get_expected_df(data_dir: str, query_name: str) -> pd.DataFrame:
    return run_reference_query(data_dir, query_name).to_pandas()


def run_queries(spark, data_dir: str, query_fns) -> dict[str, pd.DataFrame]:
    jobs = (
        lambda query=query: query(spark, data_dir).toArrow().to_pandas()
        for query in query_fns
    )
    names = (query.__name__ for query in query_fns)
    return dict(zip(names, run_concurrently(spark, *jobs), strict=True))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def labeled(data_dir):
    return get_expected_df(data_dir, "labeled_features")


@pytest.fixture(scope="module")
def exact(labeled):
    return ReferenceBaseline(labeled[labeled.label_date < CUTOFF])


@pytest.fixture(scope="module")
def current_customers(data_dir):
    history_pdf = get_expected_df(data_dir, "customer_feature_history")
    return history_pdf[history_pdf.is_current].set_index("customer_id")


def join_future_month(data_dir: str, months_ahead: int) -> pd.DataFrame:
    months_pdf = get_expected_df(data_dir, "loan_months")
    shifted_dates = pd.to_datetime(months_pdf.snapshot_date) - pd.DateOffset(
        months=months_ahead
    )
    future_pdf = months_pdf.assign(snapshot_date=shifted_dates.dt.date)
    return months_pdf.merge(
        future_pdf, on=["loan_id", "snapshot_date"], how="left", suffixes=("", "_later")
    )


def index_by_loan_month(pdf: pd.DataFrame, column: str) -> dict:
    return pdf.set_index(["loan_id", "snapshot_date"])[column].fillna(-1).to_dict()


def test_identical_customers_form_single_segment(spark):
    customer_df = spark.createDataFrame(
        run_reference_query(get_sample_dir("sf0.001"), "gold_features").slice(0, 1)
    )
    identical_df = customer_df.union(customer_df.withColumn("customer_id", lit("twin")))
    assert (
        to_sorted_tuples(
            Segmentation.fit(identical_df).assign(identical_df), "segment", "distance"
        )
        == [(0, 0)] * 2
    )


def test_flags_salary_income_mismatch_but_not_univariate_outliers(spark):
    table = run_reference_query(get_sample_dir(), "dated_features")
    pdf = table.to_pandas()
    # Inject synthetic anomalies: typical salaries for high earners, and univariate income outliers.
    high_earners = pdf.index[
        pdf.annual_income.between(*pdf.annual_income.quantile([0.85, 0.95]))
    ]
    pdf.loc[high_earners[:5], "customer_id"] = "at odds"
    pdf.loc[high_earners[:5], "monthly_inhand_salary"] = (
        pdf.monthly_inhand_salary.quantile(0.3)
    )
    pdf.loc[high_earners[5:10], "customer_id"] = "absurd"
    pdf.loc[high_earners[5:10], "annual_income"] = 1e9
    pdf.loc[high_earners[10:15], ["customer_id", "total_emi_per_month"]] = (
        "huge installment",
        40_000,
    )
    pdf.loc[high_earners[15:20], ["customer_id", "monthly_balance"]] = "filled in", 0
    pdf.loc[high_earners[20], ["customer_id", "age", "credit_history_months"]] = (
        "too long",
        20,
        300,
    )
    features_df = spark.createDataFrame(pa.Table.from_pandas(pdf, table.schema))
    scores = anomalies.anomaly_scores(features_df).toArrow().to_pandas()

    mismatched = scores[scores.customer_id == "at odds"]
    assert mismatched.needs_review.all()
    assert set(mismatched.feature_a) == {"annual_income"}
    assert set(mismatched.feature_b) == {"monthly_inhand_salary"}
    assert not scores[scores.customer_id == "absurd"].needs_review.any()
    assert scores.needs_review.mean() < 0.03

    reported_features = pd.concat(
        scores[["customer_id", f"feature_{suffix}", f"value_{suffix}"]].set_axis(
            ["customer_id", "feature", "feature_value"], axis=1
        )
        for suffix in "ab"
    )
    assert not (reported_features.feature_value == 40_000).any()
    assert not (
        reported_features[reported_features.feature == "monthly_balance"].feature_value
        == 0
    ).any()
    assert reported_features.merge(
        distributions.find_outliers(features_df).toPandas()
    ).empty
    long_history_row = scores[scores.customer_id == "too long"].iloc[0]
    assert (long_history_row.needs_review, long_history_row.feature_b) == (
        True,
        "credit_history_months",
    )


def test_top_anomalies_report_no_univariate_outliers(spark):
    data_dir = get_sample_dir("sf0.1")
    top_anomalies = (
        queries.financial_anomaly_scores(spark, data_dir)
        .sort(desc("anomaly_score"))
        .head(20)
    )
    bounds = (
        get_expected_df(data_dir, "gold_features")[FEATURE_NAMES]
        .astype(float)
        .quantile([0.002, 0.99])
    )
    for row in top_anomalies:
        for feature, value in (
            (row.feature_a, row.value_a),
            (row.feature_b, row.value_b),
        ):
            assert bounds[feature].min() <= value <= bounds[feature].max()


def ks_distance(sample_a: pd.Series, sample_b: pd.Series) -> float:
    values = np.concatenate([sample_a, sample_b])
    ecdfs = (
        np.searchsorted(np.sort(s), values, side="right") / len(s)
        for s in (sample_a, sample_b)
    )
    return np.abs(np.subtract(*ecdfs)).max()


def test_score_shift_handles_ties_and_is_null_without_reference_loans(spark):
    june, july = date(2024, 6, 30), date(2024, 7, 15)
    rows = [
        (june, 0.2, 0),
        (june, 0.2, 0),
        (june, 0.4, 1),
        (july, 0.2, None),
        (july, 0.4, 1),
    ]
    scores_df = spark.createDataFrame(
        rows, "loan_start_date date, score double, label int"
    )
    (report,) = monitoring.build_monthly_report(scores_df).collect()
    assert report == (
        date(2024, 7, 1),
        2,
        1,
        1,
        pytest.approx(0.3),
        pytest.approx(1 / 6),
        None,
    )
    no_reference_df = monitoring.build_monthly_report(scores_df, date(2024, 1, 1))
    assert to_sorted_tuples(no_reference_df, "score_shift") == [(None,)] * 2
