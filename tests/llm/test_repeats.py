"""Tests for suffix sorting and repeated substring removal, checked against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchworks.llm.repeats import PIECES_PER_BUCKET, remove_repeated_substrings
from pitchworks.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def brute_force_repeats(ids: list, texts: list[str | None], min_length: int) -> Counter:
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    rows = Counter()
    for doc_id, data in zip(ids, encoded):
        spans, remaining_bytes = [], bytearray(data)
        for i in range(len(data) - min_length + 1):
            if substring_counts[data[i : i + min_length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= i else i,
                        i + min_length,
                    )
                )
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        rows[doc_id, len(data), tuple(spans), bytes(remaining_bytes)] += 1
    return rows


@given(
    data=st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 20, b"ab" * 15]), min_size=1
    ).map(b"".join),
    depth=st.sampled_from([1, 7, 16, 45]),
)
def test_sort_suffixes_orders_by_prefix_and_flags_group_starts(data, depth):
    data += b"c" * depth
    starts = np.arange(len(data) - depth + 1)
    suffixes, is_group_start = sort_suffixes(data, starts, starts == 0, depth)
    prefixes = [data[offset : offset + depth] for offset in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [
        previous != current for previous, current in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(
    "size, bucket_pieces", [(400, PIECES_PER_BUCKET), (400, 3), (9, 5)]
)
def test_remove_repeated_substrings_matches_brute_force(spark, size, bucket_pieces):
    rng = random.Random(size)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=150_000))
    passage = generate_text(1, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        noise,
        f"<{noise[65_400 : 65_400 + size]}><{noise[1000 : 999 + size]}>",
        noise[5000 : 5000 + size] + noise[7000 : 7000 + size],
        f"{generate_text(2, 80)} twice {generate_text(2, 80)}",
        *(
            f"{generate_text(10 + i, i)}{passage[i % 7 :]}{generate_text(50 + i, 30 - i)}"
            for i in range(30)
        ),
        generate_text(3, 100),
        generate_text(3, 100),
        generate_text(4, 100),
        passage,
    ]
    ids = [*range(len(texts) - 4), 100, 100, 100, None]
    rows = remove_repeated_substrings(
        documents(spark, texts, ids), size, bucket_pieces
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )
    assert actual == brute_force_repeats(ids, texts, size)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
