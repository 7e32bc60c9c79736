"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

from __future__ import annotations

import os
from itertools import batched
from unittest.mock import patch

import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from pitchworks.llm import bpe
from pitchworks.llm.queries import load_default_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    generate_text,
)

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'stmdSé中1½.😀",
    "re",
    "ll",
    "the",
    "ing",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda texts: [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_matches_reference_on_whitespace_contractions_and_symbols(
    tokenizer, expected_ids, texts
):
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == expected_ids(texts)
    assert tokenizer.decode(ids) == texts


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=3
    ),
    chunk_size=st.integers(1, 9),
)
def test_encoding_is_independent_of_chunk_size(
    tokenizer, expected_ids, texts, chunk_size
):
    with patch.object(bpe, "_SLAB", chunk_size):
        assert tokenizer.encode(
            [text.encode() for text in texts]
        ).to_pylist() == expected_ids(texts)


def test_matches_reference_across_word_lengths_and_tied_merge_ranks(
    tokenizer, expected_ids
):
    letters = generate_text(1, 200).replace(" ", "").replace(".", "")
    texts = [
        source[:size]
        for size in range(1, 300)
        for source in (letters, "a" * 300, "=" * 300)
    ]
    assert tokenizer.encode(
        [text.encode() for text in texts]
    ).to_pylist() == expected_ids(texts)


def test_word_boundaries_match_reference_across_unicode():
    pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    for code_points in batched(
        [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)], 5_000
    ):
        text = "".join(
            f"a{character}1{character}!" for character in map(chr, code_points)
        )
        offsets = bpe._get_word_offsets([text])
        assert (offsets[1:] - offsets[:-1]).tolist() == [
            len(word) for word, _ in pre_tokenizer.pre_tokenize_str(text)
        ]


def test_round_trips_edge_case_and_duplicate_rows(spark, tokenizer, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "it's", "it's"]
    decoded_df = bpe.decode(bpe.encode(documents(spark, texts), tokenizer), tokenizer)
    assert collect_ordered_values(decoded_df, "token_ids") == expected_ids(texts)
    assert collect_ordered_values(decoded_df, "decoded") == [
        text or "" for text in texts
    ]
    assert bpe.round_trip(documents(spark, []), tokenizer).isEmpty()


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer):
    df = spark.createDataFrame(
        [(0, None), (1, [64, None, -1, 99_999, 127])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_ordered_values(bpe.decode(df, tokenizer), "decoded") == [
        "",
        "a\N{REPLACEMENT CHARACTER}",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
