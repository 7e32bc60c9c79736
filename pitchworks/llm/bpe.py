"""Byte-level BPE encoding and decoding, using a segment tree to select the next merge.

The leaves of the tree are a word's adjacent symbol pairs, keyed by merge rank and then position.
Each internal node holds the minimum of its children, so the root is always the leftmost pair with
the lowest rank. A merge takes three leaf updates regardless of word length.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchworks.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    from_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from pitchworks.llm.tasks import with_arrow_columns, to_utf8_bytes
from pitchworks.llm.words import Vocabulary, iter_text_chunks

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CATEGORIES = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
# Whitespace after a non-whitespace character always starts a new word.
_WORD_END = re.compile(r"(?<=\S)[ \t\r\n]")

# The tokenizers library pre-tokenizes using Unicode 16.0. These are the letters and digits added since
# 15.0, which Python's unicodedata may lack.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
    2EBF0-2EE5D
"""
_NEW_DIGITS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
# Control characters that count as whitespace.
_CONTROL_SPACES = "9-D 85"

# Characters per encoding batch. Each distinct word is merged once per batch.
_SLAB = 3 << 19
# Maximum word length for vectorised merging. Longer words are too rare to benefit.
_LOCKSTEP_BYTES = 127
# Total tree leaves per vectorised merge, small enough to fit in the CPU cache.
_LOCKSTEP_LEAVES = 1 << 16


def _parse_code_points(hex_ranges: str) -> list[int]:
    bounds = [
        [int(bound, 16) for bound in span.split("-")] for span in hex_ranges.split()
    ]
    return [point for span in bounds for point in range(span[0], span[-1] + 1)]


_LISTED_CLASSES = {
    point: char_class
    for char_class, hex_ranges in (
        (_LETTER, _NEW_LETTERS),
        (_NUMBER, _NEW_DIGITS),
        (_SPACE, _CONTROL_SPACES),
    )
    for point in _parse_code_points(hex_ranges)
}


def _get_char_class(point: int) -> int:
    return _LISTED_CLASSES.get(point) or _CATEGORIES.get(
        unicodedata.category(chr(point))[0], _OTHER
    )


def _build_byte_to_char_table() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else a code point from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_points = iter(range(0x100, 0x200))
    return [
        chr(value if value in printable else next(fallback_points))
        for value in range(256)
    ]


def _get_word_offsets(parts: list[str]) -> np.ndarray:
    """Pre-tokenize `parts` and return the byte offsets of the words in their concatenation.

    A word is a contraction, a run of whitespace, or a run of letters, numbers or other characters
    with an optional leading space. Merges never cross word boundaries.
    """
    joined = "".join(parts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    class_lookup = np.zeros(code_points.max(initial=127) + 1, np.int8)
    class_lookup[:128] = class_lookup[code_points[code_points > 127]] = 1
    for point in np.flatnonzero(class_lookup).tolist():
        class_lookup[point] = _get_char_class(point)
    char_classes = np.append(class_lookup[code_points], np.int8(_OTHER))
    is_part_start = np.zeros(len(char_classes), bool)
    is_part_start[sizes_to_offsets(list(map(len, parts)))] = True

    is_word_start = run_start_mask(char_classes) | is_part_start
    is_leading_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_part_start[1:]
    )
    is_word_start[:-1] |= is_leading_space
    is_word_start[1:] &= ~(is_leading_space & (code_points == ord(" ")))
    for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
        if is_word_start[start] and not (
            is_part_start[start + 1] or is_part_start[end - 1]
        ):
            is_word_start[start + 1], is_word_start[end] = False, True
    return np.flatnonzero(np.frombuffer(joined.encode() + b" ", np.uint8) >> 6 != 2)[
        is_word_start
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    )


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a JSON file in the tokenizers library's format."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalisation"
            )
        vocab = spec["model"]["vocab"]
        byte_to_char = _build_byte_to_char_table()
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_ids = np.array([vocab[char] for char in byte_to_char], np.int32)
        # Padding id: never merges and decodes to an empty string.
        self._blank = max([*vocab.values(), *self._added.values()]) + 1

        char_to_byte = {ord(char): value for value, char in enumerate(byte_to_char)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._blank + 1)]
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.uint64
        )
        self._mergeable = Vocabulary(self._pairs * GOLDEN_GAMMA)
        self._ranks = np.full(self._mergeable.size + 1, len(merges))
        self._ranks[self._mergeable.numbers(self._pairs * GOLDEN_GAMMA)] = np.arange(
            len(merges)
        )
        self._rank_of: dict[int, int] = {}

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split_texts = [
            self._added_pattern.split(text.decode(errors="replace")) for text in texts
        ]
        parts = [part for text in split_texts for part in text[0::2]]
        token_counts = np.zeros(len(parts), np.int64)
        id_batches = [np.empty(0, np.int32)]
        for part_indices, batch in iter_text_chunks(parts, _WORD_END, _SLAB):
            offsets, ids = self._encode_slab(batch)
            np.add.at(token_counts, part_indices, np.diff(offsets))
            id_batches.append(ids)

        part_offsets = sizes_to_offsets(token_counts)
        ids = np.concatenate(id_batches)
        added_counts = np.array([len(text) // 2 for text in split_texts], np.int64)
        first_parts = sizes_to_offsets(added_counts + 1)
        added_ids = [self._added[token] for text in split_texts for token in text[1::2]]
        ids = np.insert(
            ids,
            part_offsets[concat_ranges(first_parts[:-1] + 1, added_counts)],
            added_ids,
        )
        return to_list_array(
            part_offsets[first_parts] + sizes_to_offsets(added_counts), ids
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to a string."""
        offsets, ids = from_list_array(id_lists)
        ids = np.where((ids >= 0) & (ids < self._blank), ids, self._blank).astype(
            np.int32
        )
        joined = pc.binary_join(to_list_array(offsets, self._spellings.take(ids)), b"")
        return [data.decode(errors="replace") for data in joined.to_pylist()]

    def _encode_slab(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts that contain no added tokens, returning offsets and token ids."""
        part_bytes = [part.encode() for part in parts]
        offsets = _get_word_offsets(parts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(part_bytes))]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        word_offsets, ids = from_list_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            word_offsets[
                np.searchsorted(offsets, sizes_to_offsets(list(map(len, part_bytes))))
            ],
            ids,
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each word as a list of token ids. `words` must not be a slice of another array."""
        sizes = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)
        symbols = self._byte_ids[
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        ]
        for height in range(2, _LOCKSTEP_BYTES.bit_length() + 1):
            word_indices = np.flatnonzero(sizes >> (height - 1) == 1)
            batch_size = _LOCKSTEP_LEAVES >> height
            for start in range(0, len(word_indices), batch_size):
                batch = word_indices[start : start + batch_size]
                positions = concat_ranges(offsets[batch], sizes[batch])
                padded_positions = concat_ranges(
                    np.arange(len(batch)) << height, sizes[batch]
                )
                padded = np.full(len(batch) << height, self._blank)
                padded[padded_positions] = symbols[positions]
                symbols[positions] = self._merge_in_lockstep(padded, height)[
                    padded_positions
                ]
        for word_index in np.flatnonzero(sizes > _LOCKSTEP_BYTES):
            word = symbols[offsets[word_index] : offsets[word_index + 1]]
            word[:] = self._merge_word(word.tolist())

        is_token = symbols != self._blank
        return to_list_array(sizes_to_offsets(is_token)[offsets], symbols[is_token])

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one word. Each merge overwrites the left symbol and sets the right to padding."""
        if not self._rank_of:
            self._rank_of = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
        symbols = [*symbols, self._blank]
        width, no_rank = len(symbols), len(self._merged)
        prev_pos = [width - 1, *range(width - 1)]
        next_pos = [*range(1, width), 0]

        def get_leaf_key(pos: int) -> int:
            return (
                self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]], no_rank)
                * width
                + pos
            )

        tree = [0] * width + [get_leaf_key(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), self._blank
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed_pos in (prev_pos[left], right, left):
                node = width + changed_pos
                key = get_leaf_key(changed_pos)
                while node and tree[node] != key:
                    tree[node] = key
                    node, key = node >> 1, min(key, tree[node ^ 1])
        return symbols[:-1]

    def _merge_in_lockstep(self, symbols: np.ndarray, height: int) -> np.ndarray:
        """Apply a vectorised `_merge_word` to a batch of words, each padded to `2**height` symbols.

        The words' segment trees share one array per level, and the last array holds the roots.
        """
        positions = np.arange(len(symbols))
        no_rank = len(self._merged)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)

        def get_leaf_keys(pos: np.ndarray) -> np.ndarray:
            pairs = symbols[pos] << 32 | symbols[next_pos[pos]]
            return (
                self._ranks[
                    self._mergeable.numbers(pairs.view(np.uint64) * GOLDEN_GAMMA)
                ]
                << 32
                | pos
            )

        levels = [get_leaf_keys(positions)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        roots = levels[-1]
        while (best_keys := roots[roots < no_rank << 32]).size:
            left = best_keys & 0xFFFFFFFF
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[best_keys >> 32], self._blank
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed_pos = np.concatenate([prev_pos[left], left])
            levels[0][changed_pos], levels[0][right] = (
                get_leaf_keys(changed_pos),
                no_rank << 32,
            )
            nodes = np.concatenate([changed_pos, right])
            for children, parents in zip(levels, levels[1:]):
                parents[nodes >> 1] = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
        return symbols


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Tokenize the `text` column into `token_ids`, replacing any existing column. Does not shuffle.

    Null or empty text produces no tokens, and text is never truncated. An added token, such as an
    end-of-text marker, is emitted only where its literal string appears in the text.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [tokenizer.encode(texts.to_pylist())],
        "token_ids array<int>",
        to_utf8_bytes(text),
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode the `token_ids` column into `decoded`, replacing any existing column.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    ids = col(token_ids).cast("array<long>")
    return with_arrow_columns(
        docs, lambda id_lists: [tokenizer.decode(id_lists)], "decoded string", ids
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Run `encode` and then `decode` in one pass, for verifying that tokenization is lossless."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts.to_pylist())
        return [ids, tokenizer.decode(ids)]

    return with_arrow_columns(
        docs,
        encode_and_decode,
        "token_ids array<int>, decoded string",
        to_utf8_bytes(text),
    )
