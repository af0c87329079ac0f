"""The baseline default model: a ridge-penalized logistic regression on standardized features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    inline,
    lit,
    log1p,
    min_by,
    struct,
    try_divide,
    when,
    zip_with,
)

from loanmart.functions.arrays import array_sum, literal_array, elementwise_product
from loanmart.models.standardize import SCALER_FIELDS, Standardizer
from loanmart.models.training import count_if_learnable, parameter_table, training_set
from loanmart.operators.feature_values import feature_names_array
from loanmart.operators.ranking import with_running_totals
from loanmart.runtime import run_concurrently, write_and_reload
from loanmart.schemas import FEATURES

PENALTY = 0.005
CANDIDATE_PENALTIES = (0.0005, 0.005, 0.05)
FOLD_STARTS = (date(2024, 7, 1), date(2024, 10, 1))

_MODEL_SCHEMA = pa.schema([*SCALER_FIELDS, ("weight", pa.float64())])


@dataclass(frozen=True)
class BaselineModel:
    """A fitted model. Scoring is plain column arithmetic, with no shuffle."""

    standardizer: Standardizer
    weights: Sequence[float]
    intercept: float

    def contributions(self) -> Column:
        """Return an array of each feature's weight times its standardized value."""
        return elementwise_product(
            self.standardizer.values(), literal_array(self.weights)
        )

    def log_odds(self) -> Column:
        return array_sum(self.contributions()) + self.intercept

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of default, and ``top_reason``.

        ``top_reason`` is the feature with the largest positive contribution, with ties broken by
        name, or null if no contribution is positive.
        """
        contributions = col("_pushes")
        positive_contributions = zip_with(
            contributions,
            feature_names_array(),
            lambda value, name: when(value > 0, struct(-value, name.alias("name"))),
        )
        return (
            df.withColumn("_pushes", self.contributions())
            .withColumn(
                "score", 1 / (1 + exp(-self.intercept - array_sum(contributions)))
            )
            .withColumn("top_reason", array_min(positive_contributions)["name"])
            .drop("_pushes")
        )


def fit_baselines(
    training_df: DataFrame, penalties: Sequence[float], tolerance: float = 1e-6
) -> list[BaselineModel | None]:
    """Fit one model per penalty, minimizing mean log loss plus penalty times the squared weights.

    The models are None unless both classes are present. ``training_df`` is scanned three times.
    """
    spark = training_df.sparkSession
    row_count, standardizer = run_concurrently(
        spark,
        lambda: count_if_learnable(training_df, "label"),
        lambda: Standardizer.fit(training_df),
    )
    if not row_count:
        return [None for _ in penalties]

    def fit(vectors: DataFrame, penalty: float) -> BaselineModel:
        # Spark's regParam multiplies half the sum of squared weights.
        fitted = LogisticRegression(
            regParam=2 * penalty, standardization=False, maxIter=500, tol=tolerance
        ).fit(vectors)
        return BaselineModel(
            standardizer, fitted.coefficients.toArray().tolist(), fitted.intercept
        )

    with training_set(
        training_df, row_count, ["loan_id"], standardizer.values(), "label"
    ) as vectors:
        return run_concurrently(
            spark, *(partial(fit, vectors, penalty) for penalty in penalties)
        )


def fit_baseline(
    training_df: DataFrame, penalty: float = PENALTY
) -> BaselineModel | None:
    return fit_baselines(training_df, [penalty])[0]


def save_baseline(
    spark: SparkSession, model: BaselineModel | None, path: str
) -> DataFrame:
    """Save a model as a table of centers, spreads and weights, and return that table.

    If ``model`` is None, an empty table is written so that a stale model is not used by mistake.
    """
    records = []
    if model is not None:
        feature_params = zip(model.standardizer.records(), model.weights, strict=True)
        records = [
            scaler_record | {"weight": weight}
            for scaler_record, weight in feature_params
        ]
        records.append({"feature": "intercept", "weight": model.intercept})
    return write_and_reload(parameter_table(spark, records, _MODEL_SCHEMA), path)


def load_baseline(spark: SparkSession, path: str) -> BaselineModel | None:
    records = spark.read.parquet(path).collect()
    if not records:
        return None
    weights = {record["feature"]: record["weight"] for record in records}
    standardizer = Standardizer.from_records(records)
    return BaselineModel(
        standardizer, [weights[name] for name in FEATURES], weights["intercept"]
    )


def walk_forward_losses(
    labeled: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    fold_starts: Sequence[date] = FOLD_STARTS,
) -> DataFrame:
    """Compute the walk-forward validation log loss for each penalty and fold.

    Each fold trains on loans labeled before its start and validates on the next three months.
    ``is_best`` marks the penalty with the lowest mean loss; a tie goes to the larger penalty.
    """
    fold_tasks = (
        partial(_fold_losses, labeled, penalties, start) for start in fold_starts
    )
    losses = reduce(
        DataFrame.unionByName, run_concurrently(labeled.sparkSession, *fold_tasks)
    )
    mean_loss = avg("log_loss").over(Window.partitionBy("penalty"))
    sort_key = when(col("mean_loss").isNotNull(), struct("mean_loss", -col("penalty")))
    # Safe to collect into one array: there is only one row per penalty and fold.
    summary = losses.withColumn("mean_loss", mean_loss).agg(
        collect_list(struct(*losses.columns)).alias("rows"),
        min_by("penalty", sort_key).alias("best"),
    )
    with_best = summary.select(inline("rows"), "best")
    return with_best.withColumn("is_best", col("penalty").eqNullSafe(col("best"))).drop(
        "best"
    )


def gains_table(scored: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Split loans into equal buckets by descending ``score`` and report the defaults captured."""
    loans = scored.select("loan_id", "label", "score", lit(1).alias("loans"))
    ranked = with_running_totals(loans, [], [desc("score"), "loan_id"], ["loans"])
    decile = expr(f"int(loans_before * {num_buckets} DIV loans_total) + 1").alias(
        "decile"
    )
    bucket_stats = ranked.groupBy(decile).agg(
        count("*").alias("loans"),
        F.sum("label").alias("bad_loans"),
        avg("score").alias("mean_score"),
    )
    # Only one row per bucket remains, so these windows need no partitioning.
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    captured_share = try_divide(
        F.sum("bad_loans").over(running_window), F.sum("bad_loans").over(full_window)
    )
    return bucket_stats.withColumn("captured_share", captured_share)


def _fold_losses(
    labeled: DataFrame, penalties: Sequence[float], start: date
) -> DataFrame:
    is_training = col("label_date") < lit(start)
    # A weak penalty makes the optimum very flat, so a loose tolerance would add noise to the losses.
    models = fit_baselines(labeled.filter(is_training), penalties, tolerance=1e-10)
    log_odds = [
        model.log_odds() if model else lit(None).cast("double") for model in models
    ]

    def summarize_penalty(index: int) -> Column:
        negative_margin = col("log_odds")[index] * (1 - 2 * col("label"))
        return struct(
            lit(penalties[index]).alias("penalty"),
            lit(start).alias("fold_start"),
            count_if(is_training).alias("train_loans"),
            count_if(~is_training).alias("validation_loans"),
            avg(_softplus(negative_margin)).alias("log_loss"),
        )

    return (
        labeled.filter(col("label_date") < add_months(lit(start), 3))
        .withColumn("log_odds", when(~is_training, array(*log_odds)))
        .agg(array(*map(summarize_penalty, range(len(penalties)))).alias("rows"))
        .select(inline("rows"))
    )


def _softplus(x: Column) -> Column:
    """Compute ``ln(1 + e^x)`` without overflow."""
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))
