"""Listener churn prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    log1p,
    when,
)

from pitchworks.functions.dates import utc_day
from pitchworks.listening.audience import PAID, filter_user_events
from pitchworks.models.common import FitResult, to_feature_vector, compute_metrics
from pitchworks.session import checkpoint

CUTOFF_DATE = dt.date(2019, 3, 4)
INACTIVITY_DAYS = 28

# Page events that signal listener dissatisfaction.
_NEGATIVE_EVENTS = ("Thumbs Down", "Error", "Downgrade", "Submit Downgrade")


def forecast_churn(
    events: DataFrame,
    cutoff_date: dt.date = CUTOFF_DATE,
    inactivity_days: int = INACTIVITY_DAYS,
) -> FitResult:
    """Predict each existing user's probability of having no events in the `inactivity_days` from `cutoff_date`.

    A logistic regression is trained with the cutoff moved `inactivity_days` earlier, so its labels are
    known by `cutoff_date`. Later events are only used for `churned`, the ground truth for evaluation.
    """
    daily_activity = checkpoint(
        filter_user_events(events)
        .groupBy("userid", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("events"),
            count_if(col("level") == PAID).alias("paid"),
            count_if(col("page").isin(*_NEGATIVE_EVENTS)).alias("complaints"),
        )
    )
    train_df = checkpoint(
        _build_user_features(
            daily_activity, cutoff_date - dt.timedelta(inactivity_days), inactivity_days
        )
    )
    test_df = _build_user_features(daily_activity, cutoff_date, inactivity_days)
    train_counts = _count_outcomes(train_df)
    if 0 < train_counts["churners"] < train_counts["users"]:
        regression = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-5)
        probability = _churn_probability(regression.fit(train_df))
    else:
        probability = lit((train_counts["churners"] + 1) / (train_counts["users"] + 2))

    predictions = checkpoint(
        test_df.select("userid", "label", probability.alias("p_churn"))
    )
    metrics = {**_count_outcomes(predictions), "area_under_roc": None}
    if 0 < metrics["churners"] < metrics["users"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_churn", numBins=0)
        metrics["area_under_roc"] = evaluator.evaluate(predictions)
    output_df = predictions.select(
        "userid", col("label").cast("boolean").alias("churned"), "p_churn"
    )
    return FitResult(output_df, metrics)


def _churn_probability(model: LogisticRegressionModel) -> Column:
    """Build a column expression for the model's probability of label 1, given a row's `features`.

    This avoids `model.transform`, which ships the training summary to the tasks. The summary references
    the session, which cannot be serialised once any of its jobs has used an `Observation`.
    """
    features = vector_to_array(col("features"))
    weights = model.coefficients.toArray().tolist()
    margin = (
        sum(features[i] * weight for i, weight in enumerate(weights)) + model.intercept
    )
    return 1 / (1 + exp(-margin))


def _count_outcomes(users: DataFrame) -> dict[str, int]:
    return compute_metrics(
        users, users=count("*"), churners=count_if(col("label") == 1)
    )


def _build_user_features(
    daily_activity: DataFrame, cutoff_date: dt.date, inactivity_days: int
) -> DataFrame:
    """Return users active before the cutoff, with `features` from before it and `label` from the cutoff on."""
    age_days = datediff(lit(cutoff_date), "day")
    is_before_cutoff = age_days > 0
    users = daily_activity.groupBy("userid").agg(
        (count_if(~is_before_cutoff & (age_days > -inactivity_days)) == 0)
        .cast("double")
        .alias("label"),
        F.min(when(is_before_cutoff, age_days)).alias("idle_days"),
        F.max(when(is_before_cutoff, age_days)).alias("tenure_days"),
        count_if(is_before_cutoff).alias("active_days"),
        count_if(is_before_cutoff & (age_days <= inactivity_days)).alias("recent_days"),
        *(
            F.sum(when(is_before_cutoff, col(name))).alias(name)
            for name in ("events", "paid", "complaints")
        ),
    )
    # Expected number of visits since the last one, given the user's historical visit frequency.
    missed_visits = expr("idle_days * active_days / (tenure_days - idle_days + 7)")
    features = [
        *map(log1p, ("idle_days", "active_days", "recent_days", missed_visits)),
        col("paid") / col("events"),
        col("complaints") / (col("events") + 20),
    ]
    return users.filter(col("active_days") > 0).select(
        "userid", "label", to_feature_vector(features)
    )
