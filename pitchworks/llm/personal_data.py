"""PII detection with weak supervision, requiring no hand-labelled spans.

1. Patterns generate candidate spans, and regex, gazetteer and context labellers vote on each (`labellers`).
2. Spark counts each vote pattern across the corpus. Expectation-maximisation uses those counts to
   estimate each labeller's reliability per PII kind (Dawid and Skene, 1979).
3. The resulting probabilities train a logistic classifier on votes, shape and context words. It makes
   the final prediction, so it can use context that no labeller covers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from pitchworks.functions.columns import hash_bucket
from pitchworks.llm.arrays import from_list_array
from pitchworks.llm.labellers import (
    PII_KINDS,
    LABELLERS,
    get_context_words,
    find_candidate_spans,
    votes,
)
from pitchworks.llm.tasks import with_arrow_columns, map_batches, to_utf8_bytes
from pitchworks.llm.training import Adam, SparseRows, logit, sigmoid

# Maximum number of training examples per PII kind and vote pattern.
EXAMPLES_PER_PATTERN = 200

# Prior reliability of each labeller, and the prior's strength in pseudo-votes: a constant plus a
# fraction of the observed votes, since two labellers alone cannot reveal which one is wrong.
_INITIAL_RELIABILITY = np.array([0.9, 0.75, 0.95, 0.95])
_BELIEF_VOTES, _BELIEF_SHARE = 20, 1.0
_EM_ITERATIONS = 100

_NUM_FEATURES = 1 << 16
_STEPS, _RATE, _SHRINKAGE = 200, 0.1, 2.0

_SPANS_DDL = (
    "personal_spans array<struct<kind: string, start: long, end: long, score: double>>"
)


class _Candidate(NamedTuple):
    text: int
    kind: int
    start: int
    end: int
    votes: list[int]
    features: list[int]


def _hash_features(kind: str, span: str, context: list[str]) -> list[int]:
    """Hash the span's shape, length and context words into feature indices."""
    shape = re.sub(r"[0-9]+", "0", re.sub(r"[^\W0-9_]+", "a", span))
    feature_names = [
        f"shape {shape}",
        f"size {len(span).bit_length()}",
        *(f"after {word}" for word in context),
    ]
    return [
        zlib.crc32(f"{kind} {name}".encode()) % _NUM_FEATURES for name in feature_names
    ]


def _iter_candidates(texts: list[str]) -> Iterator[_Candidate]:
    """Yield candidate spans ordered by text, kind and start, skipping those that overlap a `certain` kind's span."""
    text_array = pa.array(texts, pa.large_string())
    matched_indices = np.flatnonzero(
        pc.match_substring_regex(
            text_array, "|".join(kind.trigger for kind in PII_KINDS)
        )
    )
    text_array = text_array.take(matched_indices)
    trigger_matches = np.column_stack(
        [pc.match_substring_regex(text_array, kind.trigger) for kind in PII_KINDS]
    )
    for text_idx, kind_mask in zip(matched_indices.tolist(), trigger_matches):
        text = texts[text_idx]
        certain_mask = bytearray(len(text))
        for kind_idx in np.flatnonzero(kind_mask).tolist():
            kind = PII_KINDS[kind_idx]
            for start, end in find_candidate_spans(kind, text):
                if kind.certain:
                    certain_mask[start:end] = b"\1" * (end - start)
                elif certain_mask.find(1, start, end) >= 0:
                    continue
                span = text[start:end]
                context = get_context_words(text, start)
                features = _hash_features(kind.name, span, context)
                yield _Candidate(
                    text_idx, kind_idx, start, end, votes(kind, span, context), features
                )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _vote_log_odds(
    reliability: np.ndarray,
    kinds: np.ndarray | int,
    vote_patterns: np.ndarray | list[int],
) -> np.ndarray:
    """Return the log odds that a span is PII given its votes, assuming independent labeller errors."""
    priors = np.array([kind.prior for kind in PII_KINDS])
    return logit(priors[kinds]) + (logit(reliability[kinds]) * vote_patterns).sum(
        axis=-1
    )


def estimate_reliability(
    kinds: np.ndarray, vote_patterns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate the probability of a correct vote per kind and labeller, from `vote_patterns` and their `counts`."""
    reliability = np.tile(_INITIAL_RELIABILITY, (len(PII_KINDS), 1))
    counts_by_kind = (kinds == np.arange(len(PII_KINDS))[:, None]) * counts
    n_votes = counts_by_kind @ (vote_patterns != 0)
    prior_strength = _BELIEF_VOTES + _BELIEF_SHARE * n_votes
    for _ in range(_EM_ITERATIONS):
        pii_prob = sigmoid(_vote_log_odds(reliability, kinds, vote_patterns))[:, None]
        n_correct = counts_by_kind @ (
            (vote_patterns > 0) * pii_prob + (vote_patterns < 0) * (1 - pii_prob)
        )
        reliability = (
            (n_correct + prior_strength * _INITIAL_RELIABILITY)
            / (n_votes + prior_strength)
        ).clip(0.5, 0.99)
    return reliability


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic model that weights labeller votes by `reliability` and hashed features by `weights`."""

    reliability: np.ndarray
    weights: np.ndarray

    def spans(self, texts: list[str], threshold: float) -> list[list[tuple]]:
        """Return each text's (kind, start, end, score) spans that are of a `certain` kind or reach `threshold`."""
        spans_by_text = [[] for _ in texts]
        for span in _iter_candidates(texts):
            log_odds = (
                _vote_log_odds(self.reliability, span.kind, span.votes)
                + self.weights[span.features].sum()
            )
            kind = PII_KINDS[span.kind]
            score = float(sigmoid(log_odds))
            if kind.certain or score >= threshold:
                spans_by_text[span.text].append(
                    (kind.name, span.start, span.end, score)
                )
        return spans_by_text


def fit_span_classifier(
    docs: DataFrame,
    examples_per_pattern: int = EXAMPLES_PER_PATTERN,
    text: str = "text",
) -> SpanClassifier:
    """Estimate labeller reliability from all texts and train the classifier on the resulting weak labels.

    At most kinds * vote patterns * `examples_per_pattern` rows are collected to the driver. If there
    are no candidate spans, the classifier falls back to the prior reliabilities.
    """

    def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            spans = list(_iter_candidates(_decode_texts(batch["data"])))
            yield [
                [getattr(span, field) for span in spans]
                for field in ("kind", "votes", "features")
            ]

    schema = "kind int, votes array<tinyint>, features array<int>"
    table = (
        map_batches(
            docs.select(to_utf8_bytes(text).alias("data")), extract_candidates, schema
        )
        .groupBy("kind", "votes", hash_bucket(examples_per_pattern, "features"))
        .agg(count("*").alias("count"), F.min("features").alias("features"))
        .withColumn("order", xxhash64("kind", "votes", "features"))
        .toArrow()
        .sort_by("order")
    )
    kinds = table["kind"].to_numpy()
    vote_patterns = from_list_array(table["votes"])[1].reshape(-1, len(LABELLERS))
    reliability = estimate_reliability(kinds, vote_patterns, table["count"].to_numpy())

    # Assign each example its most likely label, weighted by the confidence of the votes.
    log_odds = _vote_log_odds(reliability, kinds, vote_patterns)
    labels = log_odds > 0
    confidence = np.abs(2 * sigmoid(log_odds) - 1)
    offsets, columns = from_list_array(table["features"])
    examples = SparseRows(offsets, columns, np.ones(len(columns)))
    weights = np.zeros(_NUM_FEATURES)
    optimiser = Adam(_RATE, 0.1)
    for step in range(_STEPS):
        errors = confidence * (sigmoid(log_odds + examples.times(weights)) - labels)
        gradient = examples.column_sums(errors, _NUM_FEATURES) + _SHRINKAGE * weights
        weights += optimiser.step(gradient) * (1 - step / _STEPS)
    return SpanClassifier(reliability, weights)


def find_personal_data(
    docs: DataFrame, model: SpanClassifier, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add or replace the `personal_spans` column, without a shuffle.

    Offsets are in code points, end exclusive. Spans are ordered by kind, following `labellers.PII_KINDS`,
    and then by start. Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone
    numbers are always reported; other kinds need a `score` of at least `threshold`.

    Null and empty texts have no spans. Duplicate rows get the same spans.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [model.spans(_decode_texts(texts), threshold)],
        _SPANS_DDL,
        to_utf8_bytes(text),
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, model: SpanClassifier, threshold: float = 0.5) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans share one placeholder. Null texts stay null.
    """

    def redact_batch(data: pa.Array) -> list:
        texts = _decode_texts(data.fill_null(b""))
        masked = list(map(_mask_spans, texts, model.spans(texts, threshold)))
        return [pa.array(masked, pa.string(), mask=np.asarray(data.is_null()))]

    return with_arrow_columns(
        docs, redact_batch, "text string", col("text").cast("binary")
    )
