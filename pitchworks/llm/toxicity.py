"""Toxicity scoring on deobfuscated text.

Each text is first restored by `deobfuscation`. Its words and their stems, which generalise to unseen
inflections, are the features of a sparse logistic regression. Weights are constrained to be
non-negative, so that adding polite words cannot offset insults.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log, sqrt, struct, xxhash64

from pitchworks.functions.columns import total
from pitchworks.llm.arrays import (
    to_list_array,
    from_list_array,
    mix64,
    owners,
    run_start_mask,
)
from pitchworks.llm.deobfuscation import (
    CharacterModel,
    deobfuscate,
    fit_character_model,
)
from pitchworks.llm.tasks import with_arrow_columns, map_batches, to_utf8_bytes
from pitchworks.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Adam,
    SparseRows,
    sample_labelled_docs,
    logit,
    sigmoid,
)
from pitchworks.llm.words import (
    NOT_SPACE,
    Vocabulary,
    sliding_uint64,
    iter_text_chunks,
    split_words,
)
from pitchworks.session import stored

# Maximum vocabulary size. The terms most significantly associated with toxic documents are kept.
MAX_TERMS = 2_000

_STEM_BYTES = (4, 5, 6, 7)
# Chunk size in bytes, and the pattern to split on, for counting terms in deobfuscated text.
_SLAB, _WORD_END = 1 << 18, re.compile(b" ")
# Term frequencies are per this many words. It is also added to each text's length, so one word cannot dominate.
_RATE_WORDS = 100
# Smoothing prior for a term's odds: this many pseudo-documents at the base toxicity rate.
_PRIOR_DOCUMENTS = 16
_STEPS = 300
_RATE = 0.2
_SPARSITY = 0.02
_SHRINKAGE = 0.02


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and text index of every word and stem, and the word count of each text."""
    words = split_words(texts, NOT_SPACE)
    text_ids, lengths = owners(words.offsets), words.ends - words.starts
    prefixes = sliding_uint64(b"\n".join(texts))[words.starts]
    hash_arrays = [words.hashes]
    text_id_arrays = [text_ids]
    for stem_length in _STEM_BYTES:
        prefixes, text_ids, lengths = (
            values[lengths >= stem_length] for values in (prefixes, text_ids, lengths)
        )
        hash_arrays.append(mix64(prefixes << (64 - 8 * stem_length)))
        text_id_arrays.append(text_ids)
    return np.concatenate(hash_arrays), np.concatenate(text_id_arrays), words.counts


def _compute_term_frequencies(texts: list[bytes], vocabulary: Vocabulary) -> SparseRows:
    """Return length-normalised term frequencies per text, saturated so that repeating a term adds little."""
    word_counts = np.zeros(len(texts), np.int64)
    occurrences = [np.empty(0, np.int64)]
    for text_ids, chunks in iter_text_chunks(texts, _WORD_END, _SLAB):
        hashes, chunk_ids, chunk_word_counts = _extract_terms(chunks)
        term_ids = vocabulary.numbers(hashes)
        occurrences.append(
            text_ids[chunk_ids[term_ids > 0]] << 32 | term_ids[term_ids > 0]
        )
        np.add.at(word_counts, text_ids, chunk_word_counts)
    text_term_keys, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    frequencies = np.tanh(
        counts * _RATE_WORDS / (word_counts[text_term_keys >> 32] + _RATE_WORDS)
    )
    offsets = np.searchsorted(text_term_keys >> 32, np.arange(len(texts) + 1))
    return SparseRows(
        offsets,
        (text_term_keys & 0xFFFFFFFF).astype(np.int32),
        frequencies.astype(np.float32),
    )


def _select_toxic_terms(sample: DataFrame) -> pa.Table:
    """Return the top `term`s by z-score for association with toxic documents, with their log odds `ratio`."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            hashes, text_ids, _ = _extract_terms(batch["data"].to_pylist())
            terms, term_ids = np.unique(hashes, return_inverse=True)
            text_term_keys = np.sort(text_ids << 32 | term_ids)
            text_ids, term_ids = np.divmod(
                text_term_keys[run_start_mask(text_term_keys)], 1 << 32
            )
            toxic_counts = np.bincount(
                term_ids[batch["label"].to_numpy()[text_ids] == 1], minlength=len(terms)
            )
            yield [terms.view(np.int64), np.bincount(term_ids), toxic_counts]

    num_docs, num_toxic = sample.agg(count("*"), total("label")).first()
    base_rate = (num_toxic + 0.5) / (num_docs + 1)
    counts_df = map_batches(
        sample.select("data", "label"),
        count_documents,
        "term long, seen long, toxic long",
    )
    doc_freq = F.sum("seen")
    toxic_doc_freq = F.sum("toxic")
    z_score = (toxic_doc_freq - base_rate * doc_freq) / sqrt(
        doc_freq * base_rate * (1 - base_rate)
    )
    smoothed_rate = (toxic_doc_freq + _PRIOR_DOCUMENTS * base_rate) / (
        doc_freq + _PRIOR_DOCUMENTS
    )
    log_odds_ratio = log(smoothed_rate / (1 - smoothed_rate)) - float(logit(base_rate))
    scored_df = counts_df.groupBy("term").agg(
        z_score.alias("surprise"), log_odds_ratio.alias("ratio")
    )
    return (
        scored_df.filter(col("surprise") > 1)
        .orderBy(desc("surprise"), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _fit_weights(
    features: SparseRows, labels: np.ndarray, log_odds_ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a non-negative logistic regression, regularising terms with a higher log odds ratio less."""
    scale, optimiser = log_odds_ratios**2, Adam(_RATE)
    weights = np.zeros(len(scale))
    bias = logit((labels.sum() + 0.1) / (len(labels) + 1))
    for step in range(_STEPS if labels.any() else 0):
        errors = sigmoid(features.times(weights * scale) + bias) - labels
        gradient = (
            features.column_sums(errors, len(scale)) * scale
            + _SPARSITY
            + _SHRINKAGE * weights
        )
        update = optimiser.step(np.append(gradient, errors.sum())) * (1 - step / _STEPS)
        weights = np.maximum(weights + update[:-1], 0)
        bias = bias + update[-1]
    return weights * scale, float(bias)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating text, and the vocabulary and weights for scoring it."""

    characters: CharacterModel
    terms: Vocabulary
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label` 1 for toxic or 0).

    The character model is fitted on all documents. The weights are fitted on at most `sample_rows`
    labelled documents, with about `sample_bytes` of text. If there are no toxic examples, all scores are low.
    """
    docs = docs.select("doc_id", "text")
    character_model = fit_character_model(docs)
    sample = deobfuscate(
        sample_labelled_docs(docs, labels, sample_rows, sample_bytes), character_model
    )
    sample = stored(sample.select(to_utf8_bytes("restored").alias("data"), "label"))

    toxic_terms = _select_toxic_terms(sample)
    hashes = toxic_terms["term"].to_numpy().view(np.uint64)
    vocabulary = Vocabulary(hashes)
    log_odds_ratios = np.zeros(len(hashes) + 1)
    log_odds_ratios[vocabulary.numbers(hashes)] = toxic_terms["ratio"].to_numpy()

    def vectorise(texts: pa.Array) -> list:
        offsets, columns, values = _compute_term_frequencies(
            texts.to_pylist(), vocabulary
        )
        return [to_list_array(offsets, columns), to_list_array(offsets, values)]

    features_df = with_arrow_columns(
        sample, vectorise, "columns array<int>, values array<float>", "data"
    )
    table = (
        features_df.withColumn("data", xxhash64("data", "label"))
        .toArrow()
        .sort_by("data")
    )
    features = SparseRows(
        *from_list_array(table["columns"]), from_list_array(table["values"])[1]
    )
    return ToxicityModel(
        character_model,
        vocabulary,
        *_fit_weights(features, table["label"].to_numpy(), log_odds_ratios),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace a `score` column holding the probability that each text is toxic.

    Texts are deobfuscated and scored in full, without a shuffle. Null and empty texts get the lowest
    possible score, and duplicate rows get the same score.
    """

    def score_batch(texts: pa.Array) -> list:
        deobfuscated = [
            restored.encode()
            for restored in model.characters.restore(texts.to_pylist())
        ]
        return [
            sigmoid(
                _compute_term_frequencies(deobfuscated, model.terms).times(
                    model.weights
                )
                + model.bias
            )
        ]

    return with_arrow_columns(docs, score_batch, "score double", to_utf8_bytes(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose `text` scores below `threshold`, with their columns unchanged."""
    nested_df = docs.select(struct("*").alias("row"))
    return (
        score_toxicity(nested_df, model, "row.text")
        .filter(col("score") < threshold)
        .select("row.*")
    )
