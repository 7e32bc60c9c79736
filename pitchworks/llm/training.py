"""Shared classifier training utilities: bounded sampling of labelled texts, a sparse matrix and an optimiser."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, lit, xxhash64

from pitchworks.functions.columns import hash_bucket, total
from pitchworks.llm.arrays import sizes_to_offsets, owners, concat_ranges
from pitchworks.llm.tasks import to_utf8_bytes
from pitchworks.operators.joins import broadcast_if_small
from pitchworks.session import stored

# Training sample limits: a hard cap on labelled documents and an approximate cap on bytes of text.
SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 64 << 20

_SAMPLING_BUCKETS = 1 << 20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Join `docs` to a deterministic sample of `labels` (`doc_id`, `label` 0 or 1).

    Null labels and duplicate rows are dropped. A document with conflicting labels is labelled 1.
    """
    doc_labels = labels.filter(isnotnull("label")).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("label").cast("int")).alias("label"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = stored(
        docs.join(broadcast_if_small(sampled_labels, max_rows), "doc_id").distinct()
    )
    total_bytes = sample.agg(total(length(to_utf8_bytes("text")))).first()[0]
    return sample.filter(
        hash_bucket(_SAMPLING_BUCKETS, lit("bytes"), "doc_id")
        < _SAMPLING_BUCKETS * max_bytes / max(total_bytes, 1)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Compute the log odds, the inverse of `sigmoid`."""
    return np.log(probability) - np.log1p(-probability)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row `i` spans `offsets[i]` to `offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at `row_indices`."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`, which has one entry per column."""
        return np.bincount(
            owners(self.offsets),
            weights[self.columns] * self.values,
            len(self.offsets) - 1,
        )

    def column_sums(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the weighted sum of each column, where `weights` has one entry per row."""
        return np.bincount(
            self.columns,
            np.repeat(weights, np.diff(self.offsets)) * self.values,
            num_columns,
        )


class Adam:
    """The Adam optimiser, which scales gradient steps by running moment estimates (Kingma and Ba, 2015)."""

    def __init__(self, learning_rate: float, epsilon: float = 1e-8):
        self._rate, self._damping = learning_rate, epsilon
        self._mean = self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the delta to add to the parameters."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient * gradient
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + self._damping
        return -self._rate / (1 - 0.9**self._steps) * self._mean / denominator
