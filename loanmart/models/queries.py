"""Train the models on a data directory and return their weights, validation metrics and scores.

Models are saved under ``target``, by default a new directory in ``spark.checkpoint.dir``. If the
training data does not contain both classes, no model is fitted and the result is empty.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanmart.book import BookSource, LoanBook, open_book
from loanmart.models import anomalies, baseline, final_arrears, monitoring
from loanmart.models.segments import Segmentation
from loanmart.operators.customers import get_current_versions
from loanmart.runtime import materialize, write_and_reload, resolve_target_dir
from loanmart.schemas import FEATURES
from loanmart.settings import TRAINING_CUTOFF


def default_logistic_model(
    spark: SparkSession,
    data: BookSource,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit and save the baseline default model, and return its centers, spreads and weights."""
    model = baseline.fit_baseline(open_book(spark, data).labeled_before(cutoff))
    return baseline.save_baseline(
        spark, model, f"{resolve_target_dir(spark, target)}/baseline_model"
    )


def default_model_tuning(spark: SparkSession, data: BookSource) -> DataFrame:
    """Tune the baseline model's penalty with walk-forward validation."""
    return baseline.walk_forward_losses(
        materialize(open_book(spark, data).labeled_features)
    )


def final_arrears_model(
    spark: SparkSession, data: BookSource, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each loan's arrears at its tenth installment from the data available at month 6."""
    loan_months = open_book(spark, data).loan_months
    return final_arrears.predict_final_arrears(loan_months, cutoff=cutoff)


def financial_anomaly_scores(spark: SparkSession, data: BookSource) -> DataFrame:
    """Score customer records by their most inconsistent pair of plausible values, and report it."""
    return anomalies.anomaly_scores(open_book(spark, data).dated_features)


def _load_saved_baseline(
    book: LoanBook, target: str, model_path: str | None
) -> baseline.BaselineModel | None:
    if model_path is None:
        default_logistic_model(book.spark, book, target)
    return baseline.load_baseline(book.spark, model_path or f"{target}/baseline_model")


def _split_by_label_date(book: LoanBook, cutoff: date) -> tuple[DataFrame, DataFrame]:
    labeled = materialize(book.labeled_features)
    is_before_cutoff = col("label_date") < lit(cutoff)
    return labeled.filter(is_before_cutoff), labeled.filter(~is_before_cutoff)
