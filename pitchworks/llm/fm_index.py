"""An FM-index over word IDs (Ferragina and Manzini, 2000) with batched phrase search."""

from __future__ import annotations

import numpy as np

from pitchworks.llm.arrays import (
    duplicate_run_mask,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Suffix array sampling interval. Other positions are recovered by LF-mapping back to a sampled one.
SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Zeros are separators, and earlier separators sort first.

    The last symbol must be a separator.
    """
    suffixes = np.argsort(symbols, kind="stable")
    unresolved = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    is_group_start = run_start_mask(symbols[suffixes]) | (symbols[suffixes] == 0)
    prefix_length = 1
    while unresolved.size:
        rank[suffixes[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved, 0)
        )
        unresolved = unresolved[duplicate_run_mask(is_group_start)]
        tied_suffixes = suffixes[unresolved]
        keys = rank[tied_suffixes] << 32 | rank[tied_suffixes + prefix_length]
        order = np.argsort(keys)
        suffixes[unresolved], is_group_start = tied_suffixes[order], run_start_mask(
            keys[order]
        )
        prefix_length *= 2
    return suffixes


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """Rank and access queries over a symbol sequence, using one bit vector per symbol bit.

    Uses the wavelet matrix layout: on each level all left children precede all right children, so
    no node pointers are needed (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols >> bit & 1 == 1
            self._levels.append(
                (bit, _RankBitVector(is_right), np.count_nonzero(~is_right))
            )
            symbols = np.concatenate([symbols[~is_right], symbols[is_right]])
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Each symbol must occur in the sequence."""
        for bit, bits, left_size in self._levels:
            ones = bits.ones_before(positions)
            positions = np.where(symbols >> bit & 1, left_size + ones, positions - ones)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, left_size in self._levels:
            is_right = bits.at(positions)
            ones = bits.ones_before(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, left_size + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """A phrase index over symbols from 1 to `alphabet_size` - 1. Matches never cross a 0 separator."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        symbols = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._preceding = WaveletTree(bwt, alphabet_size)
        self._smaller = sizes_to_offsets(np.bincount(symbols, minlength=alphabet_size))
        is_sampled = (suffixes % SUFFIX_SAMPLE_INTERVAL == 0) | (bwt == 0)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match. Each row is a phrase, left-padded with zeros."""
        phrase_ids, low, high = self._search(phrases)
        return np.repeat(phrase_ids, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search, returning the indices of matching phrases and their suffix array ranges."""
        is_present = np.diff(self._smaller) > 0
        phrase_ids = np.flatnonzero(is_present[phrases].all(axis=1))
        low, high = (
            self._smaller[phrases[phrase_ids, -1]],
            self._smaller[phrases[phrase_ids, -1] + 1],
        )
        for column in reversed(range(phrases.shape[1] - 1)):
            active = np.flatnonzero(phrases[phrase_ids, column])
            symbols = phrases[phrase_ids[active], column]
            for bound in (low, high):
                bound[active] = self._smaller[symbols] + self._preceding.rank(
                    symbols, bound[active]
                )
            phrase_ids, low, high = (
                values[low < high] for values in (phrase_ids, low, high)
            )
        return phrase_ids, low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix by LF-mapping back to the nearest sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while rows.size:
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.ones_before(rows[is_sampled])
            ]
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            positions[pending] += 1
        return positions
