"""Credit-risk reports over a data directory containing a built datamart or raw extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanmart.analytics import (
    borrowers,
    correlation,
    distributions,
    portfolio,
    scorecard,
    sketches,
    transitions,
)
from loanmart.book import BookSource, open_book
from loanmart.operators.loans import to_loan_months
from loanmart.runtime import write_and_reload, resolve_target_dir
from loanmart.schemas import FEATURES
from loanmart.settings import BAD_DPD, COMPLETED_BEFORE


def bad_rate_curve(
    spark: SparkSession,
    data: BookSource,
    dpd: int = BAD_DPD,
    started_before: date = COMPLETED_BEFORE,
) -> DataFrame:
    """Return the bad rate of completed loans by month on book, to help choose a label definition."""
    loans = open_book(spark, data).stored_loans
    return portfolio.bad_rate_by_mob(loans, dpd, started_before).orderBy("mob")


def final_installment(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the status of completed loans at their tenth and final installment."""
    return portfolio.loans_at_installment(open_book(spark, data).loans)


def vintage_curves(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return a bad-rate curve for each origination month, by count and by amount."""
    return portfolio.bad_rate_by_vintage(open_book(spark, data).loans)


def portfolio_aging(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return monthly loan counts, balance, arrears and collections by delinquency bucket."""
    return portfolio.aging_report(open_book(spark, data).loan_months)


def default_survival_curve(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the probability of no default by month on book, treating open loans as censored."""
    return portfolio.survival_by_start_year(open_book(spark, data).loan_months)


def roll_rates(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return each month's transition matrix of loans between delinquency buckets."""
    return transitions.monthly_roll_rates(open_book(spark, data).loan_months)


def delinquency_forecast(spark: SparkSession, data: BookSource) -> DataFrame:
    """Project the latest delinquency distribution six months ahead using observed roll rates."""
    return transitions.bucket_forecast(open_book(spark, data).loan_months)


def default_before_cure(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the probability of six missed installments before cure, by term and arrears depth."""
    return transitions.default_probability_by_depth(open_book(spark, data).loan_months)


def customer_exposure(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return each customer's monthly balance, arrears and worst delinquency across their loans."""
    return borrowers.monthly_exposure(open_book(spark, data).loan_months)


def top_overdue_customers(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return each month's top 20 customers by amount in arrears, with their share of the total."""
    # Deduplication keeps the row with the highest arrears, so it is safe to filter first.
    in_arrears = open_book(spark, data).loans.filter(col("overdue_amt") > 0)
    return borrowers.top_customers_by_arrears(to_loan_months(in_arrears))


def borrower_history_at_origination(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return, for each loan, the customer's loan performance before its origination."""
    return borrowers.history_at_origination(open_book(spark, data).loan_months)


def linked_customers(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return groups of customers linked by shared national IDs, with their bad label counts."""
    book = open_book(spark, data)
    return borrowers.linked_customer_groups(book.attributes, book.labels)


def bad_rate_by_segment(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the default rate by age band, credit mix and spending level, with all subtotals."""
    return scorecard.bad_rate_cube(open_book(spark, data).labeled_features)


def bad_rate_by_loan_type(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the default rate by the types of other loans that borrowers listed at application."""
    book = open_book(spark, data)
    return scorecard.bad_rate_by_listed_loan(book.labeled_features, book.loan_lists)


def feature_weight_of_evidence(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the weight of evidence (WoE) of each feature's deciles, for scorecard development."""
    return scorecard.weight_of_evidence(open_book(spark, data).labeled_features)


def feature_ranking_power(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return each feature's exact univariate AUC and KS for separating bad loans from good ones."""
    return scorecard.feature_auc_ks(open_book(spark, data).labeled_features)


def feature_profile(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return each feature's null and zero counts, range, mean, standard deviation and median."""
    return distributions.profile_features(open_book(spark, data).features)


def feature_outliers(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return extreme feature values that remain after cleaning, such as ages in the hundreds."""
    return distributions.find_outliers(open_book(spark, data).dated_features)


def feature_drift(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return each feature's quarterly distribution drift (PSI) from the 2023 baseline."""
    return distributions.quarterly_drift(open_book(spark, data).dated_features)


def feature_correlations(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the correlation of every feature pair, to identify redundant features."""
    return correlation.pairwise_correlations(
        open_book(spark, data).features, list(FEATURES)
    )


def approx_distinct_customers(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers and loans by month, year and overall from stored monthly sketches."""
    monthly_sketches = sketches.monthly_id_sketches(open_book(spark, data).loans)
    stored_sketches = write_and_reload(
        monthly_sketches, f"{resolve_target_dir(spark, target)}/monthly_id_sketches"
    )
    return sketches.distinct_ids_by_period(stored_sketches)


def approx_feature_quantiles(spark: SparkSession, data: BookSource) -> DataFrame:
    """Estimate percentiles of every feature, for setting caps and bin edges."""
    return sketches.feature_percentiles(open_book(spark, data).features)


def approx_heavy_customers(spark: SparkSession, data: BookSource) -> DataFrame:
    """Find heavy-hitter accounts that dominate the ledger and would skew unweighted bad rates."""
    return sketches.heavy_hitter_customers(open_book(spark, data).loans)
