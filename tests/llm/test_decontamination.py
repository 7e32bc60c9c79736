"""Tests for the FM-index and benchmark overlap, using brute-force scans as the reference."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchworks.llm.decontamination import (
    BLOCK_BYTES,
    _NgramIndex,
    compute_benchmark_overlap,
    drop_contaminated,
    remove_spans,
)
from pitchworks.llm.fm_index import FMIndex
from pitchworks.session import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_values,
    reference_tokenize,
    generate_text,
)

LONG, SHORT = generate_text(1, 40), "Two Words"
BENCHMARK_ITEMS = [
    (9, LONG),
    (10, LONG),
    (10, LONG),
    (2, SHORT),
    (3, None),
    (4, "..."),
    (None, "nameless item"),
    (5, "ab " * 20),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    df = documents(
        spark, [text for _, text in items], [item_id for item_id, _ in items]
    )
    return df.withColumnRenamed("doc_id", "item_id")


def scanned(text: str | None) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
    ):
        n = min(len(item_words), 13)
        ngrams = [item_words[i : i + n] for i in range(len(item_words) - n + 1)]
        for i in range(len(words) - n + 1 if n else 0):
            if words[i : i + n] in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
    )


@given(
    symbols=st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 5]), max_size=300),
    patterns=st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1),
)
def test_fm_index_finds_all_occurrences(symbols, patterns):
    symbols = symbols + [1, 2] * 40
    padded = np.array([[0] * (4 - len(pattern)) + pattern for pattern in patterns])
    expected = [
        (pattern_index, offset)
        for pattern_index, pattern in enumerate(patterns)
        for offset in range(len(symbols))
        if symbols[offset : offset + len(pattern)] == pattern
    ]
    assert sorted(zip(*FMIndex(np.array(symbols), 6).find(padded))) == expected


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_overlap_matches_brute_force(spark, block_bytes):
    words = LONG.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 30)} {' '.join(words[5:18])}, two-WORDS {generate_text(3, 9)}",
        " ".join(words[:12]),
        " ".join(words[12:]).title().replace("É", "é").replace("Ñ", "ñ"),
        "two",
        "words, a nameless item",
    ]
    ids = [*range(len(texts)), 8]
    overlap_df = compute_benchmark_overlap(
        documents(spark, [*texts, texts[8]], ids),
        benchmark(spark),
        block_bytes=block_bytes,
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            [i for span in row.spans for i in range(*span)],
            row.item_ids,
        )
        for row in overlap_df.collect()
    ]
    assert sorted(actual) == sorted((doc_id, *scanned(texts[doc_id])) for doc_id in ids)


def test_search_uses_bounded_memory_when_all_items_share_a_prompt():
    ids = list(map(str, range(1_000)))
    index = _NgramIndex(
        pa.table(
            {
                "item_id": ids,
                "data": [
                    f"{generate_text(7, 112)} {item_id}".encode() for item_id in ids
                ],
            }
        ),
        13,
    )
    tracemalloc.start()
    _, _, item_ids = index.search(pa.array([generate_text(7, 112).encode()] * 100))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert item_ids.to_pylist() == [ids] * 100 and peak_bytes < 20 << 20


def test_handles_empty_inputs(spark):
    assert compute_benchmark_overlap(documents(spark, []), benchmark(spark)).isEmpty()
    assert collect_ordered_values(
        compute_benchmark_overlap(documents(spark, [LONG]), benchmark(spark, [])),
        "n_hit",
    ) == [0]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_drops_documents_with_at_least_five_percent_overlap(spark, block_bytes):
    docs_df = documents(
        spark,
        [
            f"{SHORT} {generate_text(4, 38)}",
            f"{SHORT} {generate_text(4, 39)}",
            None,
            SHORT,
        ],
        [0, 1, 2, None],
    )
    filtered_df = drop_contaminated(docs_df, benchmark(spark), block_bytes=block_bytes)
    assert filtered_df.columns == docs_df.columns and collect_ordered_values(
        filtered_df, "doc_id"
    ) == [1, 2]


def test_small_benchmark_uses_single_scan_and_no_shuffle(spark, capsys):
    drop_contaminated(stored(documents(spark, [LONG])), benchmark(spark)).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_removes_matched_spans_from_text(spark):
    docs_df = documents(spark, ["Né two words, then TWO words.", None]).select(
        "doc_id", "text"
    )
    cleaned_df = remove_spans(
        docs_df.join(compute_benchmark_overlap(docs_df, benchmark(spark)), "doc_id")
    )
    assert collect_ordered_values(cleaned_df, "text") == ["Né , then .", None]
