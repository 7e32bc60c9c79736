"""Vectorised tokenisation of UTF-8 texts into hashed words, without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import AnyStr, NamedTuple

import numpy as np

from pitchworks.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, concat_ranges


def make_byte_mask(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = make_byte_mask(rb"[^\x20\x09-\x0D]")
# Every non-ASCII character counts as a letter.
ALPHANUMERIC = make_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, in order. Positions are byte offsets into the newline-joined texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window at each offset as a uint64, zero-padded past the end of `data`."""
    return np.ndarray(
        (len(data) + 1,), f"{byte_order}u8", data + bytes(8), strides=(1,)
    )


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the full contents of each byte span."""
    windows = sliding_uint64(data)
    hashes = mix64(
        (windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = (
        windows[starts[span_ids] + block_offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(sizes[span_ids] - block_offsets, 8)]
    )
    tail_blocks = mix64(
        mix64(tail_blocks) + block_offsets.astype(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tail_blocks, sizes_to_offsets(tail_block_counts)[:-1])
    )
    return hashes


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def split_words(texts: Sequence[bytes], byte_mask: bytes) -> Words:
    """Tokenise texts into maximal runs of the bytes in `byte_mask`, hashed after ASCII lowercasing."""
    data = b"\n".join(texts).lower()
    starts, ends = find_true_runs(np.frombuffer(data.translate(byte_mask), bool))
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    hashes = hash_spans(data, starts, ends - starts)
    return Words(
        hashes, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )


def _parts(
    text: AnyStr, delimiter: re.Pattern[AnyStr], chunk_size: int
) -> Iterator[AnyStr]:
    start = 0
    while match := delimiter.search(text, start + chunk_size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_text_chunks(
    texts: Sequence[AnyStr], delimiter: re.Pattern[AnyStr], chunk_size: int
) -> Iterator[tuple[np.ndarray, list[AnyStr]]]:
    """Yield (source text indices, chunks) for all texts in order, about `chunk_size` characters at a time.

    Longer texts are split just before matches of `delimiter`, so intermediate arrays do not grow with text length.
    """
    text_ids, chunks, buffered_size = [], [], 0
    for text_id, text in enumerate(texts):
        for chunk in _parts(text, delimiter, chunk_size):
            if chunks and buffered_size + len(chunk) > chunk_size:
                yield np.array(text_ids), chunks
                text_ids, chunks, buffered_size = [], [], 0
            text_ids.append(text_id)
            chunks.append(chunk)
            buffered_size += len(chunk)
    if chunks:
        yield np.array(text_ids), chunks


class Vocabulary:
    """Maps word hashes to integer IDs starting at 1. Out-of-vocabulary words map to 0."""

    def __init__(self, hashes: np.ndarray):
        unique_hashes = np.unique(hashes)
        self.size = len(unique_hashes)
        # Bucket the sorted hashes by their top bits, so a lookup scans from the start of its bucket.
        bucket_bits = self.size.bit_length() + 2
        self._shift = 64 - bucket_bits
        bucket_lower_bounds = (
            np.arange(1 << bucket_bits, dtype=np.uint64) << self._shift
        )
        self._first = np.searchsorted(unique_hashes, bucket_lower_bounds).astype(
            np.int32
        )
        self._hashes = np.append(unique_hashes, np.uint64(2**64 - 1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the ID of each word hash, or 0 if it is not in the vocabulary."""
        positions = self._first[(hashes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while pending.size:
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        return np.where(
            (self._hashes[positions] == hashes) & (positions < self.size),
            positions + 1,
            0,
        )
