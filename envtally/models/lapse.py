"""Predict churn risk for recently active users with logistic regression on their activity history.

The model is trained on all earlier cutoffs, spaced one horizon apart, whose outcomes were known by
the prediction cutoff. No data on or after the cutoff leaks into features or training labels.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from envtally.counters import log_counters
from envtally.files.scratch import materialize
from envtally.functions.days import utc_day
from envtally.period import Period, start_of_day
from envtally.sources.usage_tables import UsageTables

LOOKBACK_DAYS = 90
HORIZON_DAYS = 30


def predict_lapse(tables: UsageTables, cutoff: date) -> tuple[DataFrame, float | None]:
    """Predict 30-day lapse probability for users active in the 90 days before ``cutoff``.

    Also returns the ROC AUC against the observed outcomes, or None unless both classes are
    present.
    """
    examples_df = materialize(_build_examples(tables, cutoff))
    is_current = col("cutoffs_back") == 0
    scored_df = examples_df.filter(is_current).select(
        "user_id",
        "active_days",
        "lapsed",
        # Round to hide floating-point noise from the nondeterministic gradient summation order.
        F.round(_fit_lapse_probability(examples_df.filter(~is_current)), 6).alias(
            "lapse_probability"
        ),
    )
    auc = roc_auc(scored_df, "lapse_probability", "lapsed")
    log_counters("predict_lapse", roc_area=auc)
    return scored_df, auc


def _build_examples(tables: UsageTables, cutoff: date) -> DataFrame:
    """Build activity statistics and a label for each cutoff and recently active user."""
    period = Period.before(start_of_day(cutoff + timedelta(days=HORIZON_DAYS)))
    # A visit falls in the label window of one cutoff and the lookback windows of the next few.
    label_cutoff_idx = ceil(col("before_cutoff") / HORIZON_DAYS)
    latest_cutoff_idx = greatest(
        ceil((col("before_cutoff") - LOOKBACK_DAYS) / HORIZON_DAYS), lit(0)
    )
    days_ago = col("before_cutoff") - col("cutoffs_back") * HORIZON_DAYS
    past_visit_age = when(days_ago > 0, days_ago)
    return (
        tables.sessions(period)
        .select(
            "user_id",
            datediff(lit(cutoff), utc_day("event_time")).alias("before_cutoff"),
        )
        .distinct()
        .withColumn(
            "cutoffs_back", explode(sequence(latest_cutoff_idx, label_cutoff_idx))
        )
        .groupBy("user_id", "cutoffs_back")
        .agg(
            count(past_visit_age).alias("active_days"),
            count_if(past_visit_age <= 30).alias("days_last_month"),
            count_if(past_visit_age <= 7).alias("days_last_week"),
            F.min(past_visit_age).alias("since_last"),
            F.max(past_visit_age).alias("since_first"),
            (F.min(days_ago) > 0).alias("lapsed"),
        )
        .filter(col("active_days") > 0)
    )


def _feature_columns() -> list[Column]:
    since_last = col("since_last")
    since_first = col("since_first")
    visits_per_day = col("active_days") / (since_first - since_last + 7)
    visits_missed = visits_per_day * since_last
    count_cols = [
        "active_days",
        "days_last_month",
        "days_last_week",
        since_last,
        since_first,
    ]
    return [log1p(column) for column in (*count_cols, visits_missed)]


def _fit_lapse_probability(train_df: DataFrame) -> Column:
    """Fit the model and return the lapse probability as a column expression.

    Falls back to the Laplace-smoothed lapse rate unless both classes are present.
    """
    num_examples, num_lapsed = train_df.agg(count("*"), count_if("lapsed")).first()
    if num_lapsed in (0, num_examples):
        return lit((num_lapsed + 1) / (num_examples + 2))
    features = _feature_columns()
    labeled_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5).fit(labeled_df)
    weighted_features = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))


def roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the ROC AUC, counting ties as half, or None unless both classes are present."""
    labeled_df = df.select(score_col, col(label_col).cast("double").alias("label"))
    min_label, max_label = labeled_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, numBins=0
    ).evaluate(labeled_df)
