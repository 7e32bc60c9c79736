"""Regression of a player's overall rating on the skill attributes in the same snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, sqrt

from pitchworks.football.games import filter_valid_dates
from pitchworks.functions.columns import all_not_null
from pitchworks.models.common import FitResult, to_feature_vector, compute_metrics
from pitchworks.operators.reshape import deduplicate_by_id
from pitchworks.schemas import SKILLS
from pitchworks.session import checkpoint

CUT = dt.date(2015, 1, 1)

# Midpoint of the rating scale, used as the fallback mean for columns with no training values.
_SCALE_MIDPOINT = 50.0


def estimate_ratings(snapshots: DataFrame, cutoff_date: dt.date = CUT) -> FitResult:
    """Fit a ridge regression on rated snapshots before `cutoff_date` and predict ratings from that date on.

    Missing skills are imputed with their training mean.
    """
    output_cols = ["id", "player_api_id", "overall_rating"]
    valid_snapshots = filter_valid_dates(snapshots.dropna(how="all", subset=SKILLS))
    examples = checkpoint(
        deduplicate_by_id(valid_snapshots, *output_cols[1:], "day", *SKILLS)
    )
    is_training = (col("day") < cutoff_date) & all_not_null("overall_rating")
    summary_df = examples.filter(is_training).selectExpr(
        "min(overall_rating) < max(overall_rating) AS varies",
        *(
            f"ifnull(avg({name}), {_SCALE_MIDPOINT}) AS {name}"
            for name in ["overall_rating", *SKILLS]
        ),
    )
    train_stats = summary_df.first()
    imputed_skills = [
        expr(f"ifnull({name}, double({train_stats[name]}))") for name in SKILLS
    ]
    examples = examples.select(*output_cols, "day", to_feature_vector(imputed_skills))

    test_df = examples.filter(col("day") >= cutoff_date)
    if train_stats.varies:
        regression = LinearRegression(
            labelCol="overall_rating", regParam=0.01, solver="normal"
        )
        test_df = regression.fit(examples.filter(is_training)).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", lit(train_stats.overall_rating))
    predictions = test_df.select(
        *output_cols, col("prediction").alias("predicted_rating")
    )

    def rmse(prediction: Column | float) -> Column:
        return sqrt(avg((col("overall_rating") - prediction) ** 2))

    metrics = compute_metrics(
        predictions,
        rated_snapshots=count("overall_rating"),
        rmse=rmse(col("predicted_rating")),
        baseline_rmse=rmse(train_stats.overall_rating),
    )
    return FitResult(predictions, metrics)
