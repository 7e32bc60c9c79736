"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on HyperMinHash sketches.

1. Sketch every document and deduplicate documents with identical shingle sets.
2. Hash bands of registers into LSH buckets, and group buckets that share the same minimum id.
3. Compare each group in tiles of bounded size, first using only corrected Jaccard estimates. Fetch
   text only for documents with a candidate match, and verify edges on the full shingle sets. Each tile
   skips pairs that are already connected and emits at most one edge per document instead of all pairs.
4. Split groups too large for one tile into blocks that each include the group's minimum id. This
   connects most of a large near-duplicate cluster in linear time. Compare the remaining documents
   against every block, unless they have too many unique shingles to match any other document.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from pitchworks.functions.columns import hash_bucket, quoted, total
from pitchworks.llm import hyperminhash
from pitchworks.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from pitchworks.llm.tasks import with_arrow_columns, map_groups, to_utf8_bytes
from pitchworks.operators.graph import connected_components
from pitchworks.operators.joins import join_with_prefilter, lookup
from pitchworks.session import stored

# Target number of shingles per block; a tile holds one or two blocks. Each document adds a fixed
# overhead of `_DOCUMENT_WEIGHT`, which also bounds the number of documents per block.
BLOCK_SHINGLES = 1 << 19
_DOCUMENT_WEIGHT = 2_500


class _SimilarityConfig(NamedTuple):
    threshold: Fraction
    shingle_words: int


def _compute_sketches(rule: _SimilarityConfig, texts: pa.Array) -> list:
    offsets, shingles = hyperminhash.build_shingle_sets(
        texts.to_pylist(), rule.shingle_words
    )
    digests = [xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)]
    return [
        np.diff(offsets),
        digests,
        [row.tobytes() for row in hyperminhash.sketch(offsets, shingles)],
    ]


def _iter_candidate_matches(
    rule: _SimilarityConfig,
    members: pa.RecordBatch,
    tiles: np.ndarray,
    labels: np.ndarray,
) -> Iterator[tuple[slice, int, np.ndarray]]:
    """Yield the tile slice, row index and candidate indices for each member that has candidate matches.

    Candidates are later rows in the same tile, sorted by descending estimated Jaccard similarity. Rows that
    already share the member's label are skipped, taking into account updates to `labels` during iteration.
    """
    sizes = members["n_shingles"].to_numpy()
    threshold = float(rule.threshold) - 1e-9
    registers = np.frombuffer(
        b"".join(members["registers"].to_pylist()), np.uint16
    ).reshape(len(sizes), -1)
    min_estimate = hyperminhash.jaccard_lower_bound(threshold)
    for start, end in pairwise(tiles.tolist()):
        for i in range(start, end - 1):
            other_sizes, size = sizes[i + 1 : end], sizes[i]
            is_eligible = (
                (labels[i + 1 : end] != labels[i])
                & (other_sizes >= threshold * size)
                & (size >= threshold * other_sizes)
            )
            if (eligible := i + 1 + np.flatnonzero(is_eligible)).size:
                estimates = hyperminhash.estimate_jaccard(
                    registers[i], size, registers[eligible], sizes[eligible]
                )
                if num_candidates := np.count_nonzero(estimates >= min_estimate):
                    yield slice(start, end), i, eligible[
                        np.argsort(-estimates)[:num_candidates]
                    ]


def _filter_candidates(
    rule: _SimilarityConfig, members: pa.RecordBatch, tiles: np.ndarray
) -> list:
    """Return the members whose sketch has at least one candidate match in their tile."""
    has_candidate = np.zeros(len(members), bool)
    for _, i, candidates in _iter_candidate_matches(
        rule, members, tiles, members["label"].to_numpy()
    ):
        has_candidate[i] = has_candidate[candidates] = True
    return members.filter(has_candidate).columns


def _verify_candidates(
    rule: _SimilarityConfig, members: pa.RecordBatch, tiles: np.ndarray
) -> list:
    """Verify candidates by exact Jaccard similarity.

    Return edges from each merged label to the smallest label it is connected to within its tile.
    """
    offsets, shingles = hyperminhash.build_shingle_sets(
        members["data"].to_pylist(), rule.shingle_words
    )
    sizes = np.diff(offsets)
    input_labels = members["label"].to_numpy()
    labels = input_labels.copy()
    for tile, i, candidates in _iter_candidate_matches(rule, members, tiles, labels):
        doc_shingles = shingles[offsets[i] : offsets[i + 1]]
        # Check the best candidate first: it is often connected to most of the others, which can then be skipped.
        for batch in (candidates[:1], candidates[1:]):
            if (
                doc_shingles.size
                and (
                    batch := batch[(labels[batch] != labels[i]) & (sizes[batch] > 0)]
                ).size
            ):
                candidate_shingles = shingles[
                    concat_ranges(offsets[batch], sizes[batch])
                ]
                is_shared = (
                    doc_shingles[np.searchsorted(doc_shingles[:-1], candidate_shingles)]
                    == candidate_shingles
                )
                intersection = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
                )
                union = sizes[i] + sizes[batch] - intersection
                matches = batch[
                    intersection * rule.threshold.denominator
                    >= union * rule.threshold.numerator
                ]
                merged_labels = np.unique(labels[[i, *matches]])
                labels[tile][(labels[tile, None] == merged_labels).any(axis=1)] = (
                    merged_labels[0]
                )
    return [input_labels[labels != input_labels], labels[labels != input_labels]]


class _ComponentBuilder:
    """Builds connected components from the sketches of distinct shingle sets."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        rule: _SimilarityConfig,
        block_shingles: int,
    ):
        self._texts = texts
        self._sketches = sketches
        self._rule = rule
        self._block_shingles = block_shingles

    def components(self) -> DataFrame:
        """Return `node` and `component` for each id that is connected to a smaller id."""
        buckets = self._shared_buckets()
        members = buckets.drop("bucket").distinct()
        groups = stored(
            members.groupBy("pivot").agg(self._blocks(lit(True)).alias("blocks"))
        )
        hashed_block = array(hash_bucket(col("blocks"), "doc_id"))
        block_ids = when(
            col("doc_id") == col("pivot"), _index_range("blocks")
        ).otherwise(hashed_block)
        tiles = members.join(groups, "pivot").withColumn("block", explode(block_ids))
        tiles = tiles.select(
            "doc_id",
            xxhash64("pivot", "block").alias("tile"),
            col("doc_id").alias("label"),
        )
        components = connected_components(self._links(tiles))

        oversized_groups = groups.filter(col("blocks") > 1)
        if oversized_groups.isEmpty():
            return components
        unresolved = self._unconnected(
            buckets.join(oversized_groups, "pivot", "left_semi"), components
        )
        if unresolved.isEmpty():
            return components
        edges = self._links(self._against_all_blocks(self._without_loners(unresolved)))
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by the group members that satisfy `condition`."""
        weight = total(when(condition, col("n_shingles") + _DOCUMENT_WEIGHT))
        return least(ceil(weight / self._block_shingles), count_if(condition)).cast(
            "int"
        )

    def _shared_buckets(self) -> DataFrame:
        """Return the members of LSH buckets with at least two documents, with the bucket's minimum id as `pivot`."""
        band_size = hyperminhash.choose_registers_per_band(float(self._rule.threshold))
        bucket_keys = [
            xxhash64(
                lit(band),
                substring("registers", 2 * band_size * band + 1, 2 * band_size),
            )
            for band in range(hyperminhash.NUM_BUCKETS // band_size)
        ]
        bands = self._sketches.select(
            "doc_id", "n_shingles", explode(array(*bucket_keys)).alias("bucket")
        )
        bucket_stats = bands.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), F.count("*").alias("size")
        )
        return stored(
            join_with_prefilter(
                bands,
                stored(bucket_stats.filter(col("size") > 1).drop("size")),
                "bucket",
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return verified edges (`a`, `b`) between labels, given tile assignments (`doc_id`, `tile`, `label`)."""
        members = join_with_prefilter(self._sketches, stored(tiles), "doc_id")
        members = members.select("doc_id", "tile", "label", "n_shingles", "registers")
        schema = "doc_id long, tile long, label long, n_shingles long, registers binary"
        candidates = stored(
            map_groups(members, "tile", partial(_filter_candidates, self._rule), schema)
        )
        with_texts = join_with_prefilter(self._texts, candidates, "doc_id")
        return stored(
            map_groups(
                with_texts,
                "tile",
                partial(_verify_candidates, self._rule),
                "a long, b long",
            )
        )

    @staticmethod
    def _unconnected(buckets: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components, with each bucket's largest as `bulk`."""
        labelled = buckets.join(components, col("doc_id") == col("node"), "left")
        labelled = labelled.withColumn("label", coalesce("component", "doc_id"))
        label_counts = labelled.groupBy("bucket", "label").count()
        majority_label = min_by("label", struct(-col("count"), "label"))
        unresolved = lookup(
            labelled, label_counts, ["bucket"], bulk=majority_label, parts=F.count("*")
        ).filter(col("parts") > 1)
        return stored(
            unresolved.select("bulk", "doc_id", "n_shingles", "label").distinct()
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Filter out documents that share too few shingles with all other members combined to meet the threshold."""
        shingle_words = self._rule.shingle_words
        threshold = self._rule.threshold

        def compute_shingles(texts: pa.Array) -> list:
            offsets, shingles = hyperminhash.build_shingle_sets(
                texts.to_pylist(), shingle_words
            )
            return [to_list_array(offsets, shingles.view(np.int64))]

        texts = join_with_prefilter(self._texts, members, "doc_id", "left_semi")
        doc_frequencies = (
            with_arrow_columns(texts, compute_shingles, "shingles array<long>", "data")
            .select("doc_id", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        )
        with_unique_counts = lookup(
            members,
            doc_frequencies.filter(col("holders") == 1),
            ["doc_id"],
            own=F.count("*"),
        )
        num_shared = col("n_shingles") - coalesce("own", lit(0))
        return stored(
            with_unique_counts.filter(
                num_shared * threshold.denominator
                >= col("n_shingles") * threshold.numerator
            )
        )

    def _against_all_blocks(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each block outside a group's largest component (`bulk`) with all of its blocks."""
        is_outer = col("label") != col("bulk")
        outer_blocks = col("outer")
        inner_blocks = col("inner")
        members = lookup(
            members,
            members,
            ["bulk"],
            outer=self._blocks(is_outer),
            inner=self._blocks(~is_outer),
        )
        block = when(is_outer, hash_bucket(outer_blocks, "doc_id")).otherwise(
            outer_blocks + hash_bucket(inner_blocks, "doc_id")
        )
        paired = members.withColumn(
            "other",
            explode(
                _index_range(
                    when(is_outer, outer_blocks + inner_blocks).otherwise(outer_blocks)
                )
            ),
        )
        tile = xxhash64("bulk", least(block, "other"), greatest(block, "other"))
        return paired.select("doc_id", tile.alias("tile"), "label")


def _index_range(count: Column | str) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return F.slice(sequence(lit(0), count), 1, count)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (integer `doc_id`, `text`).

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are connected if the Jaccard
    similarity of their shingle sets, compared as 64-bit hashes, is at least `threshold`. `component_id`
    is the minimum id in the connected component, and that document is marked `kept`. A pair exactly at
    the threshold shares no LSH band with probability 1 in 100,000; the result is otherwise exact.

    A text with fewer than `shingle_words` words forms a single shingle. Rows with a null or blank text,
    or a null id, are never matched and are always kept. Rows with the same id are treated as one
    document: each produces an output row, all in the same cluster. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rule = _SimilarityConfig(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes("text").alias("data")
    )
    schema = "n_shingles long, digest binary, registers binary"
    sketches = stored(
        with_arrow_columns(
            texts, partial(_compute_sketches, rule), schema, "data"
        ).drop("data")
    )

    valid_sketches = sketches.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
    duplicates = lookup(
        valid_sketches.select("doc_id", "digest"),
        valid_sketches,
        ["digest"],
        original=F.min("doc_id"),
    )
    duplicates = duplicates.filter(col("doc_id") != col("original"))
    duplicates = stored(
        duplicates.groupBy("doc_id").agg(F.min("original").alias("original"))
    )
    distinct_sketches = join_with_prefilter(
        valid_sketches.drop("digest"), duplicates, "doc_id", "left_anti"
    )
    components = _ComponentBuilder(
        texts, distinct_sketches, rule, block_shingles
    ).components()

    node = coalesce("original", "doc_id")
    doc_nodes = (
        sketches.select("doc_id", "n_shingles")
        .join(duplicates, "doc_id", "left")
        .withColumn("node", node)
    )
    component = coalesce("component", "node")
    return doc_nodes.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate `docs` to one row per cluster from `cluster_near_duplicates`, preserving all columns.

    If several rows share the kept id, keep the one with the longest text. Ties go to the text that sorts last.
    """
    clusters = cluster_near_duplicates(docs, threshold, shingle_words).filter(
        isnotnull("doc_id")
    )
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = stored(id_counts.filter(~col("kept") | (col("count") > 1)))
    deduplicated = join_with_prefilter(docs, duplicate_ids, "doc_id", "left_anti")
    if not duplicate_ids.filter("kept").isEmpty():
        repeated_id_rows = join_with_prefilter(
            docs, duplicate_ids.filter("kept"), "doc_id", "left_semi"
        )
        longest_row = max_by(struct("*"), struct(length("text"), "text")).alias("row")
        deduplicated = deduplicated.unionByName(
            repeated_id_rows.groupBy("doc_id").agg(longest_row).select("row.*")
        )
    return deduplicated.select(*map(quoted, docs.columns))
