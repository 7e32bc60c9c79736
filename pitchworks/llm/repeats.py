"""Exact substring deduplication: remove long repeated byte strings using a distributed suffix array.

Suffixes are bucketed by their anchor (minimizer): the substring with the smallest hash within their first
`min_bytes` (Schleimer et al., 2003). Suffixes that share that prefix have the same anchor, so buckets
can be sorted independently. Adjacent suffixes usually share an anchor too, so they are shuffled together
as one piece of text.

1. Split the texts into pieces, keeping only hashes and positions.
2. Drop pieces that are alone in their bucket, since they contain no repeats. Deduplicate the rest and
   fetch each distinct piece once, with its occurrence count.
3. Sort each bucket with `suffix_sort`. A suffix is repeated if its prefix occurs at least twice.
4. Process skewed buckets recursively, splitting their pieces again with longer anchors. Skew arises
   when a passage appears in many different contexts, producing too many distinct pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    length,
    lit,
    lpad,
    struct,
    unhex,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pitchworks.llm.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
    get_run_offsets,
    run_start_mask,
)
from pitchworks.llm.suffix_sort import sort_suffixes
from pitchworks.llm.tasks import (
    with_arrow_columns,
    map_batches,
    map_groups,
    to_utf8_bytes,
)
from pitchworks.operators.joins import broadcast_if_small, split_by_key_bitmap
from pitchworks.session import stored

# Maximum number of distinct pieces sorted in one bucket.
PIECES_PER_BUCKET = 1_000

# Anchor length as a fraction of `min_bytes` in each splitting pass. In the last, each bucket is one string.
_ANCHOR_FRACTIONS = (0.2, 0.9, 1.0)
# Number of suffixes per batch when selecting anchors, regardless of text length.
_SLAB = 1 << 16


class _AnchorSplitter:
    """Splits texts into runs of consecutive suffixes that share the same anchor occurrence."""

    def __init__(self, min_bytes: int, anchor_bytes: int):
        self._min_bytes = min_bytes
        self._anchor_bytes = anchor_bytes
        size = _SLAB + min_bytes
        self._powers = np.cumprod(np.full(size, GOLDEN_GAMMA))
        self._inverses = np.cumprod(
            np.full(size, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
        )
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64(2 ** size.bit_length() - 1)

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash at each position and each suffix's anchor position (leftmost minimum hash)."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        hashes = mix64(hashes * self._inverses[: len(hashes)])
        window_min = hashes & ~self._place_mask | self._places[: len(hashes)]
        width = 1
        window_size = self._min_bytes - self._anchor_bytes + 1
        while step := min(width, window_size - width):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width += step
        return hashes, (window_min & self._place_mask).view(np.int64)

    def _slabs(self, texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
        """Yield batches of (text index, offset, bytes). Long texts are split into overlapping chunks."""
        batch, size = [], 0
        for text_idx, text in enumerate(texts):
            for start in range(0, len(text) - self._min_bytes + 1, _SLAB):
                chunk = text[start : start + _SLAB + self._min_bytes - 1]
                if size + len(chunk) > len(self._powers):
                    yield batch
                    batch, size = [], 0
                batch.append((text_idx, start, chunk))
                size += len(chunk)
        if batch:
            yield batch

    def pieces(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield (text index, start, size, anchor offset, anchor hash, digest) for every piece."""
        for batch in self._slabs(texts):
            text_indices, chunk_starts, chunks = zip(*batch)
            data, offsets = b"".join(chunks), sizes_to_offsets(list(map(len, chunks)))
            hashes, anchors = self._anchors(np.frombuffer(data, np.uint8))
            is_run_start = run_start_mask(anchors)
            limits = offsets[1:] - self._min_bytes + 1
            is_run_start[offsets[:-1]] = is_run_start[limits[:-1]] = True
            run_offsets = get_run_offsets(is_run_start)
            chunk_idx = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
            in_bounds = run_offsets[:-1] < limits[chunk_idx]
            chunk_idx, starts, ends = (
                chunk_idx[in_bounds],
                run_offsets[:-1][in_bounds],
                run_offsets[1:][in_bounds] + self._min_bytes - 1,
            )
            yield from zip(
                np.array(text_indices)[chunk_idx].tolist(),
                (
                    np.array(chunk_starts)[chunk_idx] + starts - offsets[chunk_idx]
                ).tolist(),
                (ends - starts).tolist(),
                (anchors[starts] - starts).tolist(),
                hashes[anchors[starts]].view(np.int64).tolist(),
                (
                    xxh3_128_digest(data[start:end])
                    for start, end in zip(starts.tolist(), ends.tolist())
                ),
            )


def _split_batches(
    min_bytes: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    splitter = _AnchorSplitter(min_bytes, anchor_bytes)
    for batch in batches:
        for pieces in batched(splitter.pieces(batch["data"].to_pylist()), _SLAB):
            text_indices, *columns = zip(*pieces)
            yield [
                *batch.select(["key", "copies"]).take(list(text_indices)).columns,
                *columns,
            ]


def _fetch_piece_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the requested pieces of each text along with their bytes."""
    for batch in batches:
        texts, text_indices = (
            batch["data"].to_pylist(),
            batch["wanted"].value_parent_indices().to_pylist(),
        )
        starts, sizes, *other_columns = batch["wanted"].flatten().flatten()
        spans = zip(text_indices, starts.to_pylist(), sizes.to_pylist())
        yield [
            *other_columns,
            [texts[text_idx][start : start + size] for text_idx, start, size in spans],
        ]


def _find_repeats_in_buckets(
    min_bytes: int, pieces: pa.RecordBatch, buckets: np.ndarray
) -> list:
    """For each piece with repeated suffixes, return the byte range covered by their first `min_bytes`.

    A piece is shorter than `2 * min_bytes`, so the covered bytes form a single span.
    """
    piece_bytes = pieces["data"].to_pylist()
    offsets = sizes_to_offsets(list(map(len, piece_bytes)))
    suffix_counts = np.diff(offsets) - min_bytes + 1
    # Equal strings have their anchor at the same offset, so group by that offset as well as by bucket.
    group_keys = concat_ranges(
        (owners(buckets) + 1) * min_bytes - pieces["anchor_at"].to_numpy(),
        suffix_counts,
    )
    order = np.argsort(group_keys, kind="stable")
    suffixes = concat_ranges(offsets[:-1], suffix_counts)[order]
    suffixes, is_run_start = sort_suffixes(
        b"".join(piece_bytes), suffixes, run_start_mask(group_keys[order]), min_bytes
    )

    run_offsets = get_run_offsets(is_run_start)
    copies = np.repeat(pieces["copies"].to_numpy().clip(max=2), np.diff(offsets))
    repeated = np.sort(
        suffixes[
            np.repeat(
                np.add.reduceat(copies[suffixes], run_offsets[:-1]) > 1,
                np.diff(run_offsets),
            )
        ]
    )
    bounds = np.searchsorted(repeated, offsets)
    matched_idx = np.flatnonzero(np.diff(bounds))
    starts = repeated[bounds[matched_idx]]
    ends = repeated[bounds[matched_idx + 1] - 1] + min_bytes
    return [
        pieces["digest"].take(matched_idx),
        starts - offsets[matched_idx],
        ends - offsets[matched_idx],
    ]


def _find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    pieces_per_bucket: int,
    anchor_fractions: tuple[float, ...],
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `end`) that cover the repeats in `texts`.

    `texts` has columns `key`, `data` and `copies`, the number of occurrences each row represents.
    """
    split_fn = partial(
        _split_batches, min_bytes, max(round(anchor_fractions[0] * min_bytes), 1)
    )
    schema = "key binary, copies long, start long, size int, anchor_at int, anchor long, digest binary"
    pieces = stored(map_batches(texts, split_fn, schema))
    anchor_counts = pieces.groupBy("anchor").agg(F.sum("copies").alias("seen"))
    pieces = stored(
        pieces.join(
            stored(anchor_counts.filter(col("seen") > 1).drop("seen")),
            "anchor",
            "left_semi",
        )
    )

    source = F.min(struct("key", "start", "size", "anchor_at", "anchor")).alias(
        "source"
    )
    distinct_pieces = pieces.groupBy("digest").agg(
        source, F.sum("copies").alias("copies")
    )
    request = struct(
        "source.start",
        "source.size",
        "source.anchor_at",
        "source.anchor",
        "digest",
        "copies",
    )
    requests_df = stored(
        distinct_pieces.groupBy("source.key").agg(collect_list(request).alias("wanted"))
    )
    sources_df = (
        split_by_key_bitmap(texts.drop("copies"), requests_df, "key")[0]
        .dropDuplicates(["key"])
        .join(requests_df, "key")
    )
    schema = "anchor_at int, anchor long, digest binary, copies long, data binary"
    fetched_df = map_batches(
        sources_df.select("data", "wanted"), _fetch_piece_bytes, schema
    )

    def find_repeats(df: DataFrame) -> DataFrame:
        return map_groups(
            df,
            "anchor",
            partial(_find_repeats_in_buckets, min_bytes),
            "digest binary, low long, high long",
        )

    bucket_sizes = (
        requests_df.select(explode("wanted.anchor").alias("anchor"))
        .groupBy("anchor")
        .count()
    )
    skewed_buckets = (
        stored(bucket_sizes.filter(col("count") > pieces_per_bucket))
        if anchor_fractions[1:]
        else None
    )
    if skewed_buckets is None or skewed_buckets.isEmpty():
        repeats_df = find_repeats(fetched_df)
    else:
        fetched_df = stored(fetched_df)
        skewed_buckets = broadcast_if_small(skewed_buckets, skewed_buckets.count())
        skewed_pieces = fetched_df.join(skewed_buckets, "anchor", "left_semi").select(
            col("digest").alias("key"), "data", "copies"
        )
        skewed_spans = _find_repeated_spans(
            skewed_pieces, min_bytes, pieces_per_bucket, anchor_fractions[1:]
        )
        repeats_df = find_repeats(
            fetched_df.join(skewed_buckets, "anchor", "left_anti")
        )
        repeats_df = repeats_df.union(
            skewed_spans.groupBy("key").agg(F.min("start"), F.max("end"))
        )
    start = col("start")
    return pieces.join(repeats_df, "digest").select(
        "key", (start + col("low")).alias("start"), (start + col("high")).alias("end")
    )


def _strip_spans(texts: pa.Array, span_lists: pa.Array) -> list:
    """Return each text's merged spans and the bytes that remain after removing them."""
    removed, kept = [], []
    for text, spans in zip(texts.to_pylist(), span_lists):
        starts = ends = []
        if spans.is_valid:
            bounds = merge_spans(
                *(bound.to_numpy() for bound in spans.values.flatten())
            )
            starts, ends = (bound.tolist() for bound in bounds)
        removed.append(list(zip(starts, ends)))
        kept.append(
            b"".join(text[start:end] for start, end in zip([0, *ends], [*starts, None]))
        )
    return [removed, kept]


def _row_key(data: Column) -> Column:
    """Hash `doc_id` and content into a 16-byte join key that distinguishes documents with duplicate or null ids."""
    hex_hashes = (
        lpad(F.hex(xxhash64(value)), 16, "0") for value in (col("doc_id"), data)
    )
    return unhex(concat(*hex_hashes))


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, pieces_per_bucket: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Remove repeated substrings from `docs` (`doc_id`, `text`), returning `doc_id`, `n_bytes`, `removed` and `kept`.

    A UTF-8 byte is removed if it lies in a substring of `min_bytes` that also occurs at another position
    in any document. All occurrences are removed, including overlapping ones. `removed` lists the
    maximal spans, end exclusive. `kept` is binary, since a span may end inside a multi-byte character.

    For null and empty texts, `removed` and `kept` are both empty. Duplicate rows count as repeats of
    each other, and each produces an output row. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        "doc_id",
        _row_key(to_utf8_bytes("text")).alias("key"),
        to_utf8_bytes("text").alias("data"),
    )
    corpus = texts.select("key", "data", lit(1).cast("long").alias("copies"))
    repeated_spans = _find_repeated_spans(
        corpus, min_bytes, pieces_per_bucket, _ANCHOR_FRACTIONS
    )
    spans_by_key = stored(
        repeated_spans.groupBy("key").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
    )

    candidate_df, unchanged_df = split_by_key_bitmap(texts, spans_by_key, "key")
    span_type = "array<struct<start: long, end: long>>"
    candidate_df = candidate_df.join(spans_by_key, "key", "left")
    candidate_df = with_arrow_columns(
        candidate_df, _strip_spans, f"removed {span_type}, kept binary", "data", "spans"
    )
    unchanged_df = unchanged_df.withColumns(
        {"removed": array().cast(span_type), "kept": col("data")}
    )
    result_df = candidate_df.drop("spans").unionByName(unchanged_df)
    return result_df.select(
        "doc_id", length("data").cast("long").alias("n_bytes"), "removed", "kept"
    )
