"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each document is a sparse vector `x` of structural statistics, hashed words and hashed metadata. Every
feature has a weight `w` and a latent vector `v`, and each pairwise interaction is weighted by the dot
product of the two latent vectors. The sum over all pairs takes time linear in the number of features, since

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|**2 - sum of |v_i x_i|**2) / 2.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from pitchworks.functions.columns import quoted
from pitchworks.llm.arrays import (
    to_list_array,
    from_list_array,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from pitchworks.llm.tasks import with_arrow_columns, to_utf8_bytes
from pitchworks.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Adam,
    SparseRows,
    sample_labelled_docs,
    sigmoid,
)
from pitchworks.llm.words import NOT_SPACE, make_byte_mask, split_words

NUM_HASH_BUCKETS = 1 << 15

# Uppercase letters, digits, sentence punctuation, other symbols, whitespace and non-ASCII bytes.
_BYTE_CLASSES = [
    make_byte_mask(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"\d",
        rb"[.,;:?'\"]",
        rb"[!#-&(-+/<->@\[-`{-~-]",
        rb"\s",
        rb"[\x80-\xFF]",
    )
]
# The structural statistics occupy the first columns of every row.
_NUM_STATISTICS = len(_BYTE_CLASSES) + 9

_STEPS = 250
_STEP_ROWS = 96
_RATE = 0.02
_DECAY = 1e-3


def _compute_line_statistics(text: bytes) -> tuple[float, float, float]:
    """Return the log line count, the fraction of duplicate lines and the fraction that end a sentence."""
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_lines = max(len(lines), 1)
    n_sentence_ends = sum(line.endswith((b".", b"?", b'"')) for line in lines)
    return (
        np.log1p(len(lines)),
        (len(lines) - len(set(lines))) / n_lines,
        n_sentence_ends / n_lines,
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse row per text: statistics, square roots of hashed word frequencies and one-hot hashed metadata."""
    texts = texts.to_pylist()
    words = split_words(texts, NOT_SPACE)
    text_idx = owners(words.offsets)
    n_words = np.maximum(words.counts, 1)
    bucket_keys, counts = np.unique(
        text_idx * NUM_HASH_BUCKETS + (words.hashes % NUM_HASH_BUCKETS).view(np.int64),
        return_counts=True,
    )
    key_text_idx = bucket_keys // NUM_HASH_BUCKETS
    n_distinct = np.bincount(key_text_idx, minlength=len(texts))
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, key_text_idx, counts)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    class_fractions = [
        [text.translate(table).count(1) / max(len(text), 1) for table in _BYTE_CLASSES]
        for text in texts
    ]
    statistics = np.column_stack(
        [
            np.sqrt(class_fractions),
            [_compute_line_statistics(text) for text in texts],
            np.ones(len(texts)),
            np.log1p(words.counts),
            np.log1p(
                np.bincount(text_idx, words.ends - words.starts, len(texts)) / n_words
            ),
            n_distinct / n_words,
            (max_counts - 1).clip(0) / n_words,
            np.bincount(text_idx[1:][repeats_previous], minlength=len(texts)) / n_words,
        ]
    )

    tag_offsets, tags = from_list_array(metadata)
    offsets = sizes_to_offsets(_NUM_STATISTICS + n_distinct + np.diff(tag_offsets))
    columns = np.empty(offsets[-1], np.int32)
    values = np.ones(offsets[-1], np.float32)
    indices = offsets[:-1, None] + np.arange(_NUM_STATISTICS)
    columns[indices], values[indices] = np.arange(_NUM_STATISTICS), statistics
    indices = concat_ranges(offsets[:-1] + _NUM_STATISTICS, n_distinct)
    columns[indices], values[indices] = (
        _NUM_STATISTICS + bucket_keys % NUM_HASH_BUCKETS,
        np.sqrt(counts / n_words[key_text_idx]),
    )
    columns[
        concat_ranges(offsets[:-1] + _NUM_STATISTICS + n_distinct, np.diff(tag_offsets))
    ] = (_NUM_STATISTICS + tags % NUM_HASH_BUCKETS)
    return SparseRows(offsets, columns, values)


@dataclass
class FactorisationMachine:
    """Each row of `parameters` holds a feature's weight, then its latent vector. Statistics are standardised."""

    parameters: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    metadata: tuple[str, ...] = ()

    def standardised(self, rows: SparseRows) -> SparseRows:
        """Return the rows with their statistics centred and scaled as in training, and outliers clipped."""
        indices = rows.offsets[:-1, None] + np.arange(_NUM_STATISTICS)
        values = rows.values.copy()
        values[indices] = ((values[indices] - self.centre) / self.scale).clip(-6, 6)
        return rows._replace(values=values)

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log odds per row, each entry's parameters times its value, and those terms summed per row."""
        terms = self.parameters[rows.columns] * rows.values[:, None]
        sums = np.add.reduceat(terms, rows.offsets[:-1])
        squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets[:-1]
        )
        return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, terms, sums

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss."""
        log_odds, terms, sums = self.forward(rows)
        row_idx = owners(rows.offsets)
        grads = sums[row_idx] - terms
        grads[:, 0] = 1
        grads *= ((sigmoid(log_odds) - labels)[row_idx] * rows.values / len(labels))[
            :, None
        ]
        return np.column_stack(
            [np.bincount(rows.columns, grad, len(self.parameters)) for grad in grads.T]
        )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    """Return an array with one hash of name and value per metadata column."""
    hashes = [
        xxhash64(lit(name), col(quoted(name)).cast("string")) for name in metadata
    ]
    return array(*hashes).cast("array<long>")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 7,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> FactorisationMachine:
    """Train a model to predict `labels` (`doc_id`, `label` 0 or 1) from `text` and categorical `metadata` in `docs`.

    Executors extract features from at most `sample_rows` labelled documents, with about `sample_bytes`
    of text. The fit is independent of row order. With no labels, every score is about 0.5.
    """

    def featurise_batch(texts: pa.Array, tags: pa.Array) -> list:
        offsets, columns, values = _extract_features(texts, tags)
        return [to_list_array(offsets, columns), to_list_array(offsets, values)]

    tagged_df = docs.select("doc_id", "text", _hash_metadata(metadata).alias("tags"))
    sample_df = sample_labelled_docs(tagged_df, labels, sample_rows, sample_bytes)
    sample_df = with_arrow_columns(
        sample_df,
        featurise_batch,
        "columns array<int>, values array<float>",
        to_utf8_bytes("text"),
        "tags",
    )
    table = sample_df.select(
        xxhash64("text", "tags", "label").alias("order"), "label", "columns", "values"
    )
    table = table.toArrow().sort_by("order")
    rows = SparseRows(
        *from_list_array(table["columns"]), from_list_array(table["values"])[1]
    )

    rng = np.random.default_rng(0)
    parameters = rng.normal(
        0, 0.01, (_NUM_STATISTICS + NUM_HASH_BUCKETS, 1 + rank)
    ).astype(np.float32)
    parameters[:, 0] = 0
    model = FactorisationMachine(
        parameters, np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS), tuple(metadata)
    )
    if table.num_rows:
        statistics = rows.values[rows.offsets[:-1, None] + np.arange(_NUM_STATISTICS)]
        # Leave constant statistics unstandardised: one of them is always 1 and acts as the bias term.
        has_variance = np.ptp(statistics, axis=0) > 0
        model.centre = np.where(has_variance, statistics.mean(axis=0), 0)
        model.scale = np.where(has_variance, statistics.std(axis=0) + 0.02, 1)
        rows = model.standardised(rows)
        targets = table["label"].to_numpy()
        optimiser = Adam(_RATE, 1e-3)
        for _ in range(_STEPS):
            batch_idx = rng.integers(len(targets), size=_STEP_ROWS)
            gradient = model.gradient(rows.take(batch_idx), targets[batch_idx]).astype(
                np.float32
            )
            parameters += optimiser.step(gradient + _DECAY * parameters)
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, text: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with the predicted probability of label 1.

    Texts are scored in full, without a shuffle. Null text is treated as empty, null metadata
    is its own category, and duplicate rows get the same score.
    """

    def score_batch(texts: pa.Array, tags: pa.Array) -> list:
        log_odds, _, _ = model.forward(
            model.standardised(_extract_features(texts, tags))
        )
        return [sigmoid(log_odds.astype(np.float64))]

    return with_arrow_columns(
        docs,
        score_batch,
        "score double",
        to_utf8_bytes(text),
        _hash_metadata(model.metadata),
    )
