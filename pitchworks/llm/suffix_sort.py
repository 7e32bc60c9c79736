"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised over many buckets of suffixes.

Multikey quicksort orders the suffixes by their first few bytes. Those still tied are likely to
share a long prefix, which quicksort would rescan repeatedly. They are inserted into blind tries, whose
nodes store only the position of their branching bit: each insertion takes a few bit tests and
one full comparison with the leaf it reaches.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitchworks.llm.arrays import (
    duplicate_run_mask,
    owners,
    get_run_offsets,
    run_start_mask,
)
from pitchworks.llm.words import sliding_uint64

SHALLOW_BYTES = 16

_COMPARED_BYTES = 1 << 19


def sort_suffixes(
    data: bytes, suffixes: np.ndarray, is_run_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of `suffixes` of `data` by the first `depth` bytes. Every suffix must be at least that long.

    `is_run_start` marks the start of each bucket. Returns the suffix array and a mask marking the start
    of each run of suffixes with the same first `depth` bytes.
    """
    suffixes = suffixes.copy()
    is_run_start = is_run_start.copy()
    _multikey_quicksort(
        data, suffixes, is_run_start, min(SHALLOW_BYTES, depth - depth % 8)
    )
    tied_idx = np.flatnonzero(duplicate_run_mask(is_run_start))
    if tied_idx.size:
        ranks = _BlindTries(
            data, suffixes[tied_idx], get_run_offsets(is_run_start[tied_idx]), depth
        ).ranks()
        order = np.argsort(ranks, kind="stable")
        suffixes[tied_idx], is_run_start[tied_idx] = suffixes[
            tied_idx[order]
        ], run_start_mask(ranks[order])
    return suffixes, is_run_start


def _multikey_quicksort(
    data: bytes, suffixes: np.ndarray, is_run_start: np.ndarray, max_depth: int
) -> None:
    """Three-way partition groups in place, eight bytes at a time, until each shares a `max_depth`-byte prefix."""
    keys_by_offset = sliding_uint64(data, ">")
    active_idx = np.arange(len(suffixes))
    depths = np.zeros(len(suffixes), np.int16)
    while (
        unsorted := duplicate_run_mask(is_run_start[active_idx]) & (depths < max_depth)
    ).any():
        active_idx = active_idx[unsorted]
        depths = depths[unsorted]
        group_offsets = get_run_offsets(is_run_start[active_idx])
        group_ids = owners(group_offsets)
        keys = keys_by_offset[suffixes[active_idx] + depths].astype(np.uint64)
        pivots = keys[(group_offsets[:-1] + group_offsets[1:]) // 2][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        order = np.argsort(partition_ids, kind="stable")
        suffixes[active_idx], is_run_start[active_idx] = suffixes[
            active_idx[order]
        ], run_start_mask(partition_ids[order])
        depths += 8 * (keys == pivots)[order]


class _BlindTries:
    """A forest of binary blind tries, one per group of suffixes.

    Inserting member `m` creates internal node `m`, with children in `_links[2 * m]` and `_links[2 * m + 1]`.
    The roots are stored after all child slots. A link holds an internal node, or `~m` for member `m`'s leaf.
    """

    def __init__(
        self, data: bytes, suffixes: np.ndarray, group_offsets: np.ndarray, depth: int
    ):
        self._bytes = np.frombuffer(data, np.uint8)
        self._suffixes = suffixes
        self._depth = depth
        n_suffixes = len(suffixes)
        group_ids = owners(group_offsets)
        self._roots = 2 * n_suffixes + np.arange(len(group_offsets) - 1)
        self._links = np.concatenate(
            [np.zeros(2 * n_suffixes, np.int64), ~group_offsets[:-1]]
        )
        self._branch_bit = np.zeros(n_suffixes, np.int64)
        self._leaf_of = np.arange(n_suffixes)

        # Each pass inserts as many members as the trie already holds, so few contend for the same link.
        insert_pass = np.frexp(np.arange(n_suffixes) - group_offsets[group_ids])[1]
        pending, current_pass = np.empty(0, np.int64), 1
        while (
            pending := np.concatenate(
                [pending, np.flatnonzero(insert_pass == current_pass)]
            )
        ).size:
            pending = self._insert(pending, self._roots[group_ids[pending]])
            current_pass += 1

    def _bit(self, members: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._bytes[self._suffixes[members] + (positions >> 3)]
            >> (7 - (positions & 7))
            & 1
        )

    def _descend(
        self, members: np.ndarray, roots: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Return the first slot on each member's path that links to a leaf or a node branching at or past its bit limit."""
        slots = roots.copy()
        active_idx = np.arange(len(members))
        while active_idx.size:
            nodes = self._links[slots[active_idx]]
            can_descend = (nodes >= 0) & (
                self._branch_bit[nodes] < bit_limits[active_idx]
            )
            active_idx = active_idx[can_descend]
            nodes = nodes[can_descend]
            slots[active_idx] = 2 * nodes + self._bit(
                members[active_idx], self._branch_bit[nodes]
            )
        return slots

    def _first_differences(self, members: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the first differing bit position of each suffix pair, or -1 if they match up to the sort depth."""
        prefixes = sliding_window_view(self._bytes, self._depth)
        member_starts = self._suffixes[members]
        other_starts = self._suffixes[others]
        mismatch_idx = np.empty(len(member_starts), np.int64)
        batch_size = _COMPARED_BYTES // self._depth + 1
        for start in range(0, len(member_starts), batch_size):
            batch = slice(start, start + batch_size)
            mismatch_idx[batch] = (
                prefixes[member_starts[batch]] != prefixes[other_starts[batch]]
            ).argmax(axis=1)
        diff_bits = (
            self._bytes[member_starts + mismatch_idx]
            ^ self._bytes[other_starts + mismatch_idx]
        )
        return np.where(
            diff_bits > 0,
            8 * mismatch_idx + 8 - np.frexp(diff_bits.astype(np.float32))[1],
            -1,
        )

    def _insert(self, members: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Insert at most one member per link and return the members that must be retried."""
        leaves = ~self._links[
            self._descend(members, roots, np.full(len(members), 8 * self._depth))
        ]
        branch_bits = self._first_differences(members, leaves)
        is_duplicate = branch_bits < 0
        self._leaf_of[members[is_duplicate]] = leaves[is_duplicate]
        members = members[~is_duplicate]
        branch_bits = branch_bits[~is_duplicate]

        slots, inserted_idx = np.unique(
            self._descend(members, roots[~is_duplicate], branch_bits), return_index=True
        )
        nodes = members[inserted_idx]
        side = self._bit(members[inserted_idx], branch_bits[inserted_idx])
        self._branch_bit[nodes] = branch_bits[inserted_idx]
        self._links[2 * nodes + side], self._links[2 * nodes + 1 - side] = (
            ~nodes,
            self._links[slots],
        )
        self._links[slots] = nodes
        return np.delete(members, inserted_idx)

    def ranks(self) -> np.ndarray:
        """Return the rank of each member's leaf in a left-to-right traversal of all tries."""
        levels, slots = [], self._roots
        while (slots := slots[self._links[slots] >= 0]).size:
            left = 2 * self._links[slots]
            levels.append((slots, left))
            slots = np.concatenate([left, left + 1])
        leaf_counts = np.ones(len(self._links), np.int64)
        for slots, left in reversed(levels):
            leaf_counts[slots] = leaf_counts[left] + leaf_counts[left + 1]
        leaf_offsets = np.zeros(len(self._links), np.int64)
        leaf_offsets[self._roots] = (
            np.cumsum(leaf_counts[self._roots]) - leaf_counts[self._roots]
        )
        for slots, left in levels:
            leaf_offsets[left], leaf_offsets[left + 1] = (
                leaf_offsets[slots],
                leaf_offsets[slots] + leaf_counts[left],
            )
        ranks = np.empty(len(self._suffixes), np.int64)
        is_leaf = self._links < 0
        ranks[~self._links[is_leaf]] = leaf_offsets[is_leaf]
        return ranks[self._leaf_of]
