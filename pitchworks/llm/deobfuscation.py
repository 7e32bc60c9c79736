"""Deobfuscate text containing look-alike symbols, spacing and repetition with a noisy channel model.

Each character of an ambiguous word has a few candidate decodings (a letter, a word break or a
deletion), each with a channel cost. Viterbi decoding finds the path through this lattice that minimizes
the channel cost plus the cost under a character 4-gram model of the corpus. Costs are in nats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchworks.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    get_run_offsets,
    run_start_mask,
)
from pitchworks.llm.tasks import with_arrow_columns, map_batches, to_utf8_bytes
from pitchworks.llm.words import hash_spans, iter_text_chunks, find_true_runs

# Maps each symbol to the letters it can substitute for. An asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}
# Characters inserted between letters to obfuscate a word: punctuation, soft hyphen and zero-width characters.
SPACERS = ".,-_~*/'\u00b7\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Look-alikes that are not punctuation. At a word boundary, only the language model disambiguates them.
_SIGNS = "$@"

_LOOKALIKE_COST = 3.0
# A spacer is usually a word break, but inside a spelled-out word ("w.o.r.d") it is usually noise.
_USUAL_COST, _UNUSUAL_COST = 0.1, 4.0
# A double letter is usually correct spelling; a run of three or more usually is not.
_DOUBLE_COST, _STRETCH_COST = 6.0, 0.5
# Cost of decoding a look-alike as a word break: boundary punctuation, a boundary digit, or either mid-word.
_EDGE_COST = 1.0
_DIGIT_COST = 5.0
_INNER_COST = 8.0

# Model alphabet: 0 is a word break, 1 to 26 are a to z, and all other letters share the remaining IDs.
_SYMBOLS = 32
_CONTEXTS = _SYMBOLS**3
_NOTHING, _BREAK = 0, ord(" ")
# Longer runs without whitespace are decoded in segments of this many characters.
_MAX_SPAN = 96
_PLANE = 0xFFFF

# Chunk size in bytes. Chunks end on word boundaries, so even spelled-out words are not split.
_SLAB = 3 << 19
_WORD_END = re.compile(rb"\n|(?<=[A-Za-z]{2}) ")
# Characters per decoding batch. A masked character can keep over a hundred paths active.
_LATTICE_CHARACTERS = 1 << 15


def _build_symbol_table() -> np.ndarray:
    points = np.arange(_PLANE + 1)
    symbols = np.where([chr(point).isalpha() for point in points], 27 + points % 5, 0)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols.astype(np.uint8)


_SYMBOL_OF = _build_symbol_table()
_IS_SPACER = np.isin(np.arange(_PLANE + 1), list(map(ord, SPACERS)))
_IS_LOOKALIKE = np.isin(np.arange(_PLANE + 1), list(map(ord, LOOKALIKES)))


def _to_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased, newline-terminated texts.

    Characters outside the Basic Multilingual Plane, such as emoji, are treated as word breaks.
    """
    lowered = [text.decode(errors="replace").lower() + "\n" for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    return np.minimum(points, _PLANE).astype("<u2"), sizes_to_offsets(
        list(map(len, lowered))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count how often each symbol follows each context of up to three letters within a word."""
    counts = np.zeros(_CONTEXTS * _SYMBOLS, np.int64)
    for _, segments in (
        chunk
        for batch in batches
        for chunk in iter_text_chunks(batch["data"].to_pylist(), _WORD_END, _SLAB)
    ):
        symbols = _SYMBOL_OF[_to_code_points(segments)[0]]
        ngrams = symbols.astype(np.int32)
        prev_symbols = np.roll(symbols, 1)
        in_word = prev_symbols > 0
        for lag in (1, 2, 3):
            ngrams += prev_symbols.astype(np.int32) * _SYMBOLS**lag
            prev_symbols = np.roll(prev_symbols, 1) * in_word
        np.add.at(counts, ngrams, 1)
    observed = np.flatnonzero(counts)
    yield [observed, counts[observed]]


class _Lattice:
    """Candidate decodings for a batch of spans. The arcs of character `i` start at `offsets[i]`."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        span_ids = np.repeat(np.arange(len(sizes)), sizes)
        span_offsets = sizes_to_offsets(sizes)
        is_letter = _SYMBOL_OF[points] > 0
        letters_before = sizes_to_offsets(is_letter)
        is_inner = (letters_before[:-1] > letters_before[span_offsets[span_ids]]) & (
            letters_before[1:] < letters_before[span_offsets[span_ids + 1]]
        )
        is_repeat = ~run_start_mask(points) & ~run_start_mask(span_ids)
        is_elongated = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
        is_spacer = _IS_SPACER[points] | (points == _BREAK)
        is_digit = (points >= ord("0")) & (points <= ord("9"))
        spacer_counts = np.bincount(span_ids, is_spacer & ~is_repeat, len(sizes))
        is_spelled_out = ((spacer_counts > 1) & (3 * spacer_counts > sizes))[span_ids]
        break_cost = np.select(
            [
                is_spacer & is_spelled_out,
                is_spacer,
                is_inner,
                is_digit,
                np.isin(points, list(map(ord, _SIGNS))),
            ],
            [_UNUSUAL_COST, _USUAL_COST, _INNER_COST, _DIGIT_COST, _LOOKALIKE_COST],
            _EDGE_COST,
        )

        rules = [
            (is_letter, points, 0.0),
            (~is_letter, _BREAK, break_cost),
            (
                is_spacer & (is_inner | is_spelled_out),
                _NOTHING,
                np.where(is_spelled_out, _USUAL_COST, _UNUSUAL_COST),
            ),
            (
                is_repeat & (is_letter | is_inner),
                _NOTHING,
                np.where(is_elongated, _STRETCH_COST, _DOUBLE_COST),
            ),
        ]
        for symbol, letters in LOOKALIKES.items():
            rules += [
                (
                    points == ord(symbol),
                    ord(letter),
                    _LOOKALIKE_COST + np.log(len(letters)),
                )
                for letter in letters
            ]
        arcs = []
        for mask, *values in rules:
            indices = np.flatnonzero(mask)
            arcs.append(
                (
                    indices,
                    *(np.broadcast_to(value, len(points))[indices] for value in values),
                )
            )
        positions, labels, costs = map(np.concatenate, zip(*arcs))
        order = np.argsort(positions, kind="stable")
        self.points = labels[order]
        self.costs = costs[order]
        self.offsets = sizes_to_offsets(np.bincount(positions, minlength=len(points)))


def _find_ambiguous_spans(
    points: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of words that contain a letter and have multiple candidate decodings."""
    is_word_char = is_letter | _IS_LOOKALIKE[points]
    prev_is_word_char = np.roll(is_word_char, 1)
    next_is_word_char = np.roll(is_word_char, -1)
    is_isolated = is_word_char & ~prev_is_word_char & ~next_is_word_char
    is_gap = _IS_SPACER[points] & prev_is_word_char & next_is_word_char | (
        points == _BREAK
    ) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    starts, ends = find_true_runs(is_word_char | is_gap)
    is_ambiguous = is_gap | is_word_char & (~is_letter | ~run_start_mask(points))
    selected = np.logical_or.reduceat(is_ambiguous, starts) & np.logical_or.reduceat(
        is_letter, starts
    )
    starts, ends = starts[selected], ends[selected]
    segment_counts = -((starts - ends) // _MAX_SPAN)
    starts = np.repeat(starts, segment_counts) + _MAX_SPAN * concat_ranges(
        0, segment_counts
    )
    return starts, np.minimum(np.repeat(ends, segment_counts) - starts, _MAX_SPAN)


class CharacterModel:
    """A within-word character 4-gram language model with Witten-Bell smoothing."""

    def __init__(self, counts: np.ndarray):
        probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
        for context_length in range(4):
            ngram_counts = counts.reshape(-1, _SYMBOLS**context_length, _SYMBOLS).sum(
                axis=0
            )
            distinct_counts = np.maximum(
                np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
            )
            backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
            probs = (ngram_counts + distinct_counts * backoff_probs) / (
                ngram_counts.sum(axis=1, keepdims=True) + distinct_counts
            )
        # Floor the probabilities so that a large corpus does not rule out unseen spellings.
        self._costs = -np.log(probs + 1e-4).astype(np.float32).ravel()

    def restore(self, texts: Sequence[bytes]) -> list[str]:
        """Return the most likely decoding of each text as lowercase words, with spaces for everything else."""
        restored = [[] for _ in texts]
        for text_indices, segments in iter_text_chunks(texts, _WORD_END, _SLAB):
            for text_idx, decoded in zip(text_indices, self._restore_slab(segments)):
                restored[text_idx].append(decoded)
        return ["".join(segments) for segments in restored]

    def _restore_slab(self, texts: Sequence[bytes]) -> list[str]:
        points, offsets = _to_code_points(texts)
        is_letter = _SYMBOL_OF[points] > 0
        starts, sizes = _find_ambiguous_spans(points, is_letter)
        hashes = hash_spans(points.tobytes(), 2 * starts, 2 * sizes)
        _, unique_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )

        decoded = np.where(is_letter, points, _BREAK)
        spans_by_size = unique_indices[np.argsort(sizes[unique_indices])]
        for batch_start, batch_end in pairwise(
            get_run_offsets(
                run_start_mask(np.cumsum(sizes[spans_by_size]) // _LATTICE_CHARACTERS)
            )
        ):
            span_ids = spans_by_size[batch_start:batch_end]
            positions = concat_ranges(starts[span_ids], sizes[span_ids])
            decoded[positions] = self._decode(points[positions], sizes[span_ids])
        decoded[concat_ranges(starts, sizes)] = decoded[
            concat_ranges(starts[unique_indices][inverse], sizes)
        ]
        joined = decoded.astype("<u2").tobytes().decode("utf-16-le")
        return [
            joined[start : end - 1].replace(chr(_NOTHING), "")
            for start, end in pairwise(offsets)
        ]

    def _decode(self, points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the best decoding of each character, using Viterbi vectorized across all spans."""
        lattice = _Lattice(points, sizes)
        span_offsets = sizes_to_offsets(sizes)
        span_ids = np.arange(len(sizes))
        context = np.zeros(len(sizes), np.int64)
        cost = np.zeros(len(sizes))
        traceback = []
        for step in range(sizes.max(initial=0)):
            parents = np.flatnonzero(sizes[span_ids] > step)
            positions = span_offsets[span_ids[parents]] + step
            arc_counts = lattice.offsets[positions + 1] - lattice.offsets[positions]
            parents = np.repeat(parents, arc_counts)
            arcs = concat_ranges(lattice.offsets[positions], arc_counts)
            span_ids = span_ids[parents]
            context = context[parents]
            labels = lattice.points[arcs]
            ngrams = context * _SYMBOLS + _SYMBOL_OF[labels]
            is_epsilon = (labels == _NOTHING) | (ngrams == 0)
            cost = (
                cost[parents]
                + lattice.costs[arcs]
                + np.where(is_epsilon, 0, self._costs[ngrams])
            )
            context = np.where(
                is_epsilon, context, np.where(labels == _BREAK, 0, ngrams % _CONTEXTS)
            )
            # Each span ends with a word break, which merges all its paths into one final state.
            is_final = sizes[span_ids] == step + 1
            cost += np.where(
                is_final & (context > 0), self._costs[context * _SYMBOLS], 0
            )
            context[is_final] = 0
            state = span_ids * _CONTEXTS + context
            order = np.argsort(
                state << 22 | (cost * 256).astype(np.int64).clip(0), kind="stable"
            )
            best = order[run_start_mask(state[order])]
            span_ids = span_ids[best]
            context = context[best]
            cost = cost[best]
            traceback.append(
                (
                    parents[best],
                    span_offsets[span_ids] + step,
                    labels[best],
                    np.flatnonzero(is_final[best]),
                )
            )

        decoded = np.empty_like(points)
        paths = np.empty(0, np.int64)
        for parents, positions, labels, finished_paths in reversed(traceback):
            paths = np.concatenate([paths, finished_paths])
            decoded[positions[paths]] = labels[paths]
            paths = parents[paths]
        return decoded


def fit_character_model(docs: DataFrame, text: str = "text") -> CharacterModel:
    """Fit a character model on the 4-gram counts of all texts.

    Counts are pre-aggregated in each task, and at most 32**4 rows are collected to the driver.
    """
    partial_counts_df = map_batches(
        docs.select(to_utf8_bytes(text).alias("data")),
        _count_ngrams,
        "gram int, count long",
    )
    table = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_CONTEXTS * _SYMBOLS)
    counts[table["gram"].to_numpy()] = table["count"].to_numpy()
    # Count consecutive word breaks as a single break.
    counts[0] = 0
    return CharacterModel(counts)


def deobfuscate(
    docs: DataFrame, model: CharacterModel, text: str = "text"
) -> DataFrame:
    """Add a `restored` column of deobfuscated words joined by single spaces. Null text gives an empty string."""

    def restore_batch(texts: pa.Array) -> list:
        return [
            [" ".join(decoded.split()) for decoded in model.restore(texts.to_pylist())]
        ]

    return with_arrow_columns(
        docs, restore_batch, "restored string", to_utf8_bytes(text)
    )
