"""Detect benchmark contamination in training documents, using one FM-index per shard.

Each task splits its documents into shards of a few megabytes, indexes each shard's words and
searches the index for every benchmark n-gram. No shuffle is needed unless the benchmark is large
enough to require multiple passes, in which case the matches are joined back to their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    length,
    lit,
    size,
    struct,
    xxhash64,
)

from pitchworks.functions.columns import hash_bucket, total
from pitchworks.llm.arrays import (
    to_list_array,
    merge_spans,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from pitchworks.llm.fm_index import FMIndex
from pitchworks.llm.tasks import with_arrow_columns, to_utf8_bytes
from pitchworks.llm.words import ALPHANUMERIC, Vocabulary, split_words, find_true_runs
from pitchworks.operators.joins import join_with_prefilter
from pitchworks.session import stored

SHARD_BYTES = 6 << 20
# Bytes of benchmark text searched per pass over the documents; expands to about 50 MB of n-grams.
BLOCK_BYTES = 4 << 20

_SPANS_DDL = "spans array<struct<start: long, end: long>>"


class _NgramIndex:
    """An inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = split_words(items["data"].to_pylist(), ALPHANUMERIC)
        self._vocabulary = Vocabulary(words.hashes)
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._item_ids = encoded_ids.dictionary
        ngram_lengths = np.minimum(words.counts, ngram_size)
        ngram_counts = np.where(ngram_lengths > 0, words.counts - ngram_lengths + 1, 0)
        item_indices = owners(sizes_to_offsets(ngram_counts))
        positions = concat_ranges(words.offsets[:-1] + ngram_lengths, ngram_counts)[
            :, None
        ] + np.arange(-ngram_size, 0)
        ngrams = self._vocabulary.numbers(words.hashes)[np.maximum(positions, 0)]
        ngrams[positions < words.offsets[item_indices, None]] = 0
        self._phrases, ngram_ids = np.unique(ngrams, axis=0, return_inverse=True)
        self._sizes = np.count_nonzero(self._phrases, axis=1)
        self._shortest = self._sizes.min(initial=ngram_size)
        postings = np.unique(
            ngram_ids << 32 | encoded_ids.indices.to_numpy()[item_indices]
        )
        self._item_offsets = sizes_to_offsets(np.bincount(postings >> 32))
        self._items = (postings & 0xFFFFFFFF).astype(np.int32)
        # Use one representative n-gram per item set, so a prompt shared by many items expands to them only once.
        item_set_hashes = np.add.reduceat(
            mix64(self._items.astype(np.uint64) + 1), self._item_offsets[:-1]
        )
        _, first_indices, inverse = np.unique(
            item_set_hashes, return_index=True, return_inverse=True
        )
        self._stand_ins = first_indices[inverse]

    def search(self, shard: pa.Array) -> list:
        """Return each document's word count, matched word spans and matched benchmark item ids."""
        words = split_words(shard.to_pylist(), ALPHANUMERIC)
        doc_indices = np.arange(len(shard) + 1)
        doc_starts = words.offsets + doc_indices
        ngram_ids, starts = self._occurrences(
            np.insert(self._vocabulary.numbers(words.hashes), words.offsets[1:], 0)
        )

        span_starts, span_ends = merge_spans(starts, starts + self._sizes[ngram_ids])
        span_offsets = np.searchsorted(span_starts, doc_starts)
        shift = doc_starts[owners(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [span_starts - shift, span_ends - shift], ["start", "end"]
        )

        hits = np.unique(
            (np.searchsorted(doc_starts, starts, "right") - 1) << 32
            | self._stand_ins[ngram_ids]
        )
        hit_docs = hits >> 32
        ngram_ids = hits & 0xFFFFFFFF
        item_counts = self._item_offsets[ngram_ids + 1] - self._item_offsets[ngram_ids]
        items = self._items[concat_ranges(self._item_offsets[ngram_ids], item_counts)]
        hits = np.unique(np.repeat(hit_docs, item_counts) << 32 | items)
        item_ids = to_list_array(
            np.searchsorted(hits >> 32, doc_indices),
            self._item_ids.take(hits & 0xFFFFFFFF),
        )
        return [words.counts, to_list_array(span_offsets, spans), item_ids]

    def _occurrences(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram id and start position of every match in a shard's word ids."""
        # N-grams never contain out-of-vocabulary words, so only index in-vocabulary runs long enough to match.
        starts, ends = find_true_runs(word_ids > 0)
        is_long_enough = ends - starts >= self._shortest
        indexed_positions = concat_ranges(
            starts[is_long_enough], (ends - starts + 1)[is_long_enough]
        )
        ngram_ids, positions = FMIndex(
            word_ids[indexed_positions], self._vocabulary.size + 1
        ).find(self._phrases)
        return ngram_ids, indexed_positions[positions]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the benchmark items and yield them in one or more blocks of about `block_bytes`."""
    item_id = col("item_id").cast("string")
    items = benchmark.select(
        item_id.alias("item_id"), to_utf8_bytes("text").alias("data")
    ).distinct()
    num_blocks = max(
        1, math.ceil(items.agg(total(length("data") + 16)).first()[0] / block_bytes)
    )
    for block in range(num_blocks):
        yield items.filter(
            hash_bucket(num_blocks, "item_id", "data") == block
        ).toArrow()


def _merge_row_spans(spans: pa.Array) -> list:
    """Merge overlapping or adjacent spans within each row."""
    sizes = spans.value_lengths().to_numpy()
    shift = owners(sizes_to_offsets(sizes)) << 32
    starts, ends = merge_spans(
        *(bound.to_numpy() + shift for bound in spans.flatten().flatten())
    )
    merged = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return [
        to_list_array(np.searchsorted(starts >> 32, np.arange(len(spans) + 1)), merged)
    ]


def _with_ngram_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> DataFrame:
    """Wrap each document in a `row` struct and add `n_words`, `n_hit`, `spans` and unsorted `item_ids`."""
    array_cols = ("spans", "item_ids")

    def search_block(df: DataFrame, items: pa.Table) -> DataFrame:
        schema = f"n_words long, {_SPANS_DDL}, item_ids array<string>"
        return with_arrow_columns(
            df,
            _NgramIndex(items, ngram_size).search,
            schema,
            to_utf8_bytes("row.text"),
            batch_bytes=SHARD_BYTES,
        )

    keyed_docs = docs.select(
        struct("*").alias("row"), struct("doc_id", xxhash64("text")).alias("key")
    )
    blocks = _blocks(benchmark, block_bytes)
    first_block = next(blocks)
    if block_hits := [
        stored(
            search_block(keyed_docs, items)
            .filter(size("spans") > 0)
            .select("key", *array_cols)
        )
        for items in blocks
    ]:
        agg_exprs = (
            flatten(collect_set(name)).alias(f"other_{name}") for name in array_cols
        )
        other_hits = stored(
            reduce(DataFrame.union, block_hits).groupBy("key").agg(*agg_exprs)
        )
        hits = search_block(
            join_with_prefilter(keyed_docs, other_hits, "key", "left"), first_block
        )
        hits = hits.withColumns(
            {
                name: concat(name, coalesce(f"other_{name}", array()))
                for name in array_cols
            }
        )
        hits = with_arrow_columns(hits, _merge_row_spans, _SPANS_DDL, "spans")
    else:
        hits = search_block(keyed_docs, first_block)
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return hits.withColumn("n_hit", n_hit)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the n-gram overlap of each document (`doc_id`, `text`) with `benchmark` (`item_id`, `text`).

    Words are runs of letters and digits, with only A to Z lowercased. An n-gram is `ngram_size`
    consecutive words of an item, or the whole item if it is shorter. Every document word inside a
    matching n-gram counts as a hit. Returns `doc_id`, `n_words`, `n_hit`, `spans` (maximal runs of
    matched words, zero-based and end-exclusive) and `item_ids` (distinct, sorted strings).

    A benchmark larger than `block_bytes` is searched block by block to limit the data sent to tasks.

    Null and empty texts have no words, and an empty benchmark matches nothing. An item with a null
    id still matches but is omitted from `item_ids`. Duplicate items count once; duplicate documents
    each produce a row. Other columns in either table are ignored.
    """
    hits = _with_ngram_hits(
        docs.select("doc_id", "text"), benchmark, ngram_size, block_bytes
    )
    item_ids = array_sort(array_distinct(array_compact("item_ids")))
    return hits.select(
        "row.doc_id", "n_words", "n_hit", "spans", item_ids.alias("item_ids")
    )


def is_contaminated(percent: int = 5) -> Column:
    """Return a predicate for `compute_benchmark_overlap` rows with hits covering at least `percent` of their words."""
    return (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 5,
    ngram_size: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the uncontaminated rows of `docs` unchanged. Each text is checked independently of its id."""
    benchmark_without_ids = benchmark.select(lit(None).alias("item_id"), "text")
    return (
        _with_ngram_hits(docs, benchmark_without_ids, ngram_size, block_bytes)
        .filter(~is_contaminated(percent))
        .select("row.*")
    )


def remove_spans(docs: DataFrame, spans: str = "spans") -> DataFrame:
    """Remove the word `spans` found by `compute_benchmark_overlap` from `text`. Null text stays null."""

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> list:
        texts = texts.to_pylist()
        for i, row_spans in enumerate(span_lists.to_pylist()):
            if row_spans:
                words = split_words([texts[i]], ALPHANUMERIC)
                starts = [0, *(words.ends[span["end"] - 1] for span in row_spans)]
                ends = [*(words.starts[span["start"]] for span in row_spans), None]
                texts[i] = b"".join(
                    texts[i][start:end] for start, end in zip(starts, ends)
                )
        return [texts]

    cleaned_docs = with_arrow_columns(
        docs, remove_batch_spans, "text binary", col("text").cast("binary"), spans
    )
    return cleaned_docs.withColumn("text", col("text").cast("string"))
