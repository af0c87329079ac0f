"""Predict a loan's arrears a fixed number of months ahead with linear regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, coalesce, col, greatest, lit, when

from loanmart.functions.arrays import array_sum, literal_array, elementwise_product
from loanmart.models.training import no_rows, training_set
from loanmart.operators.labels import get_first_row_at_mob
from loanmart.operators.loans import loan_month_range_window, with_month_no
from loanmart.runtime import materialize
from loanmart.schemas import LOAN_MONTH_KEY
from loanmart.settings import TRAINING_CUTOFF

# Just enough regularization to keep the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 0.001


def build_arrears_examples(
    loan_months: DataFrame, mob: int, months_ahead: int
) -> DataFrame:
    """Build one example per loan: ``inputs`` as of ``mob`` and the later ``final_arrears`` target.

    Every feature is a monetary amount, so one linear model fits loans of all sizes.
    """
    arrears = greatest("overdue_amt", lit(0.0))
    window_columns = {
        "final_arrears": F.max(arrears).over(
            loan_month_range_window(months_ahead, months_ahead)
        ),
        "month_ago": coalesce(
            F.max(arrears).over(loan_month_range_window(-1, -1)), arrears
        ),
        "worst_so_far": F.max(arrears).over(loan_month_range_window(None, 0)),
    }
    examples = get_first_row_at_mob(
        with_month_no(loan_months).withColumns(window_columns), mob
    )

    def due_amount_if(condition: Column) -> Column:
        return when(condition, col("due_amt")).otherwise(0.0)

    arrears_change = arrears - col("month_ago")
    installments_missed = col("installments_missed")
    is_underpaid = (arrears > 0) & (col("paid_amt") < col("due_amt"))
    features = array(
        arrears,
        when(is_underpaid, arrears).otherwise(0.0),
        greatest(arrears_change, lit(0.0)),
        col("worst_so_far"),
        col("due_amt").cast("double"),
        due_amount_if(is_underpaid),
        due_amount_if(is_underpaid & (col("paid_amt") <= 0)),
        due_amount_if(col("worst_so_far") > 0),
        *(due_amount_if(installments_missed >= threshold) for threshold in (1, 2, 3)),
    )
    return examples.select(*LOAN_MONTH_KEY, "final_arrears", features.alias("inputs"))


def predict_final_arrears(
    loan_months: DataFrame,
    mob: int = 6,
    months_ahead: int = 4,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on outcomes observed before ``cutoff`` and predict for snapshots on or after it."""
    examples = materialize(build_arrears_examples(loan_months, mob, months_ahead))
    is_matured = add_months("snapshot_date", months_ahead) < lit(cutoff)
    training_df = examples.filter(is_matured & col("final_arrears").isNotNull())
    row_count = training_df.count()
    if not row_count:
        return no_rows(examples.drop("inputs"), predicted_arrears="double")

    with training_set(
        training_df, row_count, ["loan_id"], col("inputs"), "final_arrears"
    ) as vectors:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(vectors)
    scoring_df = examples.filter(col("snapshot_date") >= lit(cutoff))
    prediction = (
        array_sum(elementwise_product("inputs", literal_array(model.coefficients)))
        + model.intercept
    )
    clipped_prediction = greatest(prediction, lit(0.0)).alias("predicted_arrears")
    return scoring_df.select(*LOAN_MONTH_KEY, "final_arrears", clipped_prediction)
