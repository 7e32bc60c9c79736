"""Shared model utilities: the result type, feature vector assembly and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from pitchworks.functions.columns import ColumnLike
from pitchworks.operators.reshape import create_literal_df
from pitchworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEED = 7


@dataclass(frozen=True)
class FitResult:
    """A model's output rows, its evaluation and baseline metrics, and any tables of fitted parameters."""

    rows: DataFrame
    metrics: Mapping[str, float | None]
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Log the metrics, write them to `<name>_metrics` along with `tables`, and return the output rows."""
        log.info("%s: %s", name, dict(self.metrics))
        metric_rows = [
            (key, None if value is None else float(value))
            for key, value in self.metrics.items()
        ]
        metrics_df = create_literal_df(
            warehouse.spark, metric_rows, "metric string, value double"
        )
        warehouse.replace_all({f"{name}_metrics": metrics_df, **self.tables})
        return self.rows


def to_feature_vector(cols: Sequence[ColumnLike]) -> Column:
    """Assemble non-null numeric columns into the `features` vector that Spark ML estimators expect."""
    return array_to_vector(array(*cols).cast("array<double>")).alias("features")


def compute_metrics(df: DataFrame, **aggregates: Column) -> dict[str, float | None]:
    """Evaluate the named aggregates over all rows and return them as a dict."""
    return (
        df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )
