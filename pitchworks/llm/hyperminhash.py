"""HyperMinHash sketches of word shingles (Yu and Weber, 2020).

Shingle hashes are partitioned into buckets, and each bucket stores its minimum in floating-point form:
the number of leading zeros and the ten bits after the first set bit. A register takes two bytes, a
quarter of a full hash, at the cost of random collisions whose expected rate is known.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from pitchworks.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from pitchworks.llm.words import NOT_SPACE, split_words

NUM_BUCKETS = 256
MANTISSA_BITS = 10

_BUCKET_BITS = 8
_FRACTION_BITS = 52
# Per-bucket probe order for filling an empty bucket from a non-empty one (Shrivastava, 2017).
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort()
    .astype(np.uint8)
)


def build_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted, distinct 64-bit shingle hashes of each text. A short text is one shingle."""
    words = split_words(texts, NOT_SPACE)
    # Zero-pad each text so that short texts still form a full shingle.
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + shingle_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for i in range(shingle_words):
        hashes = (hashes ^ hashes >> 29) * GOLDEN_GAMMA + padded[i : i + len(hashes)]

    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    offsets = sizes_to_offsets(counts)
    hashes = mix64(hashes[concat_ranges(starts, counts)])
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return sizes_to_offsets(is_distinct)[offsets], hashes[is_distinct]


def sketch(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return one row of registers per sorted shingle set: all zero for an empty set, otherwise all nonzero."""
    flat_indices = owners(offsets) * NUM_BUCKETS + (
        shingles >> (64 - _BUCKET_BITS)
    ).view(np.int64)
    is_bucket_min = run_start_mask(flat_indices)
    fractions = (shingles[is_bucket_min] << _BUCKET_BITS >> (64 - _FRACTION_BITS)) | 1
    mantissas, exponents = np.frexp(fractions.astype(np.float64))
    leading_zeros = _FRACTION_BITS - exponents
    quantized_mantissas = ((2 * mantissas - 1) * 2**MANTISSA_BITS).astype(np.int64)
    raw_registers = np.zeros((len(offsets) - 1, NUM_BUCKETS), np.uint16)
    raw_registers.flat[flat_indices[is_bucket_min]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | quantized_mantissas

    registers = raw_registers.copy()
    row, bucket = np.nonzero((raw_registers == 0) & (np.diff(offsets) > 0)[:, None])
    for probe_buckets in _DENSIFICATION_ORDER.T:
        if not row.size:
            break
        registers[row, bucket] = fill_values = raw_registers[row, probe_buckets[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    return registers


def estimate_jaccard(
    query_sketch: np.ndarray,
    query_size: int,
    candidate_sketches: np.ndarray,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each candidate, correcting for register collisions."""
    # A bucket's minimum is approximately exponentially distributed, with its shingle count as the rate.
    # On average, a register covers an interval of width 2**-MANTISSA_BITS / (2 ln 2) times its value.
    query_rate = query_size / NUM_BUCKETS
    candidate_rates = candidate_sizes / NUM_BUCKETS
    total_rates = query_rate + candidate_rates
    collision_factor = (
        query_rate
        * candidate_rates
        / total_rates**2
        * (1 - np.exp(-total_rates) * (1 + total_rates))
        / (np.expm1(-query_rate) * np.expm1(-candidate_rates))
    )
    collision_prob = collision_factor * 2.0**-MANTISSA_BITS / (2 * math.log(2))
    return (
        (candidate_sketches == query_sketch).sum(axis=1) / NUM_BUCKETS - collision_prob
    ) / (1 - collision_prob)


def jaccard_lower_bound(similarity: float) -> float:
    """Return a lower bound on the estimate for a pair with this similarity, five standard errors below it.

    Densification may double the variance.
    """
    return (
        similarity
        - 5 * math.sqrt(2 * similarity * (1 - similarity) / NUM_BUCKETS)
        - 1 / NUM_BUCKETS
    )


def choose_registers_per_band(similarity: float, miss_rate: float = 1e-5) -> int:
    """Return the largest LSH band width whose false negative rate at `similarity` is at most `miss_rate`."""
    widths = range(1, 33)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (NUM_BUCKETS // width) <= miss_rate
        ),
        default=1,
    )
