"""Approximate nearest neighbour search using randomly rotated one-bit codes (Gao and Long, 2024).

Each vector is encoded as the sign bits of its rotated residual from its cell centroid, plus two
correction scalars: its distance from the centroid, and the alignment between the signs and the residual.
These give an unbiased estimate of its inner product with a query, along with an error bound. Only
vectors whose lower bound beats the best distances found so far are reranked by exact distance.

Each query first searches a sample of its own cell (the landmarks) to get an upper bound on the distance
to its neighbours, then probes every cell within that radius. This pruning loses no neighbours: queries
probe few cells on clustered data and all cells on unstructured data. Within a cell, query blocks are
paired with index blocks in tiles, so a skewed cell is spread over many tasks and neither side is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pitchworks.functions.columns import hash_bucket
from pitchworks.llm.arrays import from_list_array
from pitchworks.llm.cells import MAX_PAIRS_PER_BATCH, VoronoiCells
from pitchworks.llm.tasks import with_arrow_columns
from pitchworks.session import stored

# Maximum number of vector components sampled to fit the centroids (32 MB). Also bounds the number of cells.
SAMPLE_VALUES = 1 << 22
# Target average number of vector components per cell, provided the sample supports enough centroids.
CELL_VALUES = 1 << 19
# Target number of vector components on each side of a tile (8 MB).
BLOCK_VALUES = 1 << 20
# Approximate number of vectors sampled from each cell as landmarks.
NUM_LANDMARKS = 512

_SAMPLES_PER_CELL = 32
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(vectors)[1].astype(np.float64).reshape(len(vectors), -1)


class Quantiser:
    """Quantises residuals from a centroid by randomly rotating them into a space with one axis per code bit."""

    def __init__(self, dimension: int, bits: int, seed: int):
        self.dimension = dimension
        self.bits = 64 * math.ceil(max(bits, dimension) / 64)
        gaussian = np.random.default_rng(seed).normal(size=(self.bits, dimension))
        self._rotation = np.linalg.qr(gaussian).Q.T

    def _directions(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit directions of the residuals, and their norms."""
        radii = np.linalg.norm(residuals, axis=1)
        return (
            residuals / np.where(radii > 0, radii, 1)[:, None] @ self._rotation,
            radii,
        )

    def encode(
        self, residuals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bit-packed code, radius and alignment of each residual."""
        directions, radii = self._directions(residuals)
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(self.bits)
        return (
            np.packbits(directions > 0, axis=1),
            radii,
            np.where(alignments > 0, alignments, 1).clip(max=1),
        )

    def estimate(
        self,
        queries: np.ndarray,
        codes: np.ndarray,
        radii: np.ndarray,
        alignments: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated squared distance from each query to each encoded vector, and its standard error."""
        directions, query_radii = self._directions(queries)
        dot_products = (
            directions.astype(np.float32)
            @ np.unpackbits(codes, axis=1).astype(np.float32).T
        )
        cosines = (2 * dot_products - directions.sum(axis=1, keepdims=True)) / (
            math.sqrt(self.bits) * alignments
        )
        scale = 2 * np.outer(query_radii, radii)
        errors = np.sqrt((1 / alignments**2 - 1) / (self.bits - 1))
        return query_radii[:, None] ** 2 + radii**2 - scale * cosines, scale * errors


@dataclass(frozen=True)
class BitIndex:
    """A quantised vector index. `rows` has columns `vec_id`, `vector`, `cell`, `code`, `radius` and `alignment`."""

    cells: VoronoiCells
    quantiser: Quantiser
    rows: DataFrame


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    rows = vectors.select("vec_id", col("embedding").alias("vector"))
    return rows.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )


def build_index(
    vectors: DataFrame,
    bits: int = 256,
    cell_values: int = CELL_VALUES,
    sample_values: int = SAMPLE_VALUES,
    seed: int = 0,
) -> BitIndex:
    """Index `vectors` (`vec_id`, `embedding`) using codes of at least `bits` bits and at least one bit per dimension.

    One cell is created per `cell_values` vector components, with centroids fitted on a sample of at most
    about `sample_values` components. Rows with a null id are dropped, as are vectors that are null, zero,
    not of the most common length, or contain null or non-finite components. Other columns are ignored.
    """
    rows = _filter_valid_vectors(vectors)
    length_counts = rows.groupBy(size("vector").alias("length")).count()
    dimension, num_vectors = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    rows = rows.filter(size("vector") == dimension)
    num_cells = (
        math.ceil(
            min(
                num_vectors * dimension / cell_values,
                sample_values / dimension / _SAMPLES_PER_CELL,
            )
        )
        or 1
    )
    sample = (
        rows.orderBy(xxhash64("vec_id", "vector"))
        .limit(num_cells * _SAMPLES_PER_CELL)
        .toArrow()["vector"]
    )
    cells = VoronoiCells(
        _to_matrix(sample) if num_vectors else np.zeros((1, 1)), num_cells, seed
    )
    quantiser = Quantiser(dimension, bits, seed)

    def encode(batch: pa.Array) -> list:
        matrix = _to_matrix(batch)
        cell_ids = cells.of(matrix)
        codes, radii, alignments = quantiser.encode(matrix - cells.centres[cell_ids])
        return [cell_ids, [code.tobytes() for code in codes], radii, alignments]

    encoded = with_arrow_columns(
        rows,
        encode,
        "cell long, code binary, radius double, alignment double",
        "vector",
    )
    return BitIndex(cells, quantiser, stored(encoded))


def _count_blocks_per_cell(
    rows: DataFrame, rows_per_block: float, output_col: str
) -> DataFrame:
    """Return the number of blocks needed for each cell's rows. The result is small enough to broadcast."""
    return rows.groupBy("cell").agg(
        ceil(count("*") / rows_per_block).cast("int").alias(output_col)
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """The parameters and stages of a nearest neighbour search. Instances are serialised to executors."""

    cells: VoronoiCells
    quantiser: Quantiser
    k: int
    confidence: float
    block_values: int

    def visits(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Return one row per query (`vec_id`, `vector`) and `cell` that may contain one of its nearest `rows`."""
        assigned_queries = stored(
            with_arrow_columns(
                queries,
                lambda batch: [self.cells.of(_to_matrix(batch))],
                "cell long",
                "vector",
            )
        )
        landmarks = rows.join(
            broadcast(
                _count_blocks_per_cell(rows, max(NUM_LANDMARKS, 4 * self.k), "one_in")
            ),
            "cell",
        )
        landmarks = landmarks.filter(hash_bucket(col("one_in"), "vec_id") == 0).drop(
            "one_in"
        )
        kth_nearest = self.nearest(assigned_queries, landmarks).filter(
            col("rank") == self.k
        )
        search_radii = kth_nearest.select(col("query_id").alias("vec_id"), "score")

        def find_cells_in_radius(batch: pa.Array, radii: pa.Array) -> list:
            return [self.cells.within(_to_matrix(batch), radii.to_numpy())]

        with_radii = assigned_queries.drop("cell").join(search_radii, "vec_id", "left")
        probes = with_arrow_columns(
            with_radii,
            find_cells_in_radius,
            "cells array<long>",
            "vector",
            coalesce("score", lit(math.inf)),
        )
        return stored(probes).select("vec_id", "vector", explode("cells").alias("cell"))

    def nearest(self, probes: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the `k` nearest of `rows` for each query, searching only the cells it probes."""
        rows_per_block = self.block_values / self.quantiser.dimension
        block_counts = _count_blocks_per_cell(probes, rows_per_block, "query_blocks")
        block_counts = stored(
            block_counts.join(
                _count_blocks_per_cell(rows, rows_per_block, "index_blocks"), "cell"
            )
        )

        def assign_tiles(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            hashed_block = hash_bucket(col(f"{block_col}s"), "vec_id", "vector").alias(
                block_col
            )
            other_blocks = explode(
                sequence(lit(0), col(f"{other_block_col}s") - 1)
            ).alias(other_block_col)
            return df.join(broadcast(block_counts), "cell").select(
                *df.columns, hashed_block, other_blocks
            )

        tile_keys = ["cell", "query_block", "index_block"]
        query_tiles = assign_tiles(probes, "query_block", "index_block").groupBy(
            tile_keys
        )
        index_tiles = assign_tiles(rows, "index_block", "query_block").groupBy(
            tile_keys
        )
        candidates = query_tiles.cogroup(index_tiles).applyInArrow(
            lambda queries, index_block: pa.table(
                self._search_tile(queries, index_block), _RESULT_SCHEMA
            ),
            "query_id long, vec_id long, score double",
        )
        deduplicated = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= self.k)

    def _search_tile(self, queries: pa.Table, index_block: pa.Table) -> dict[str, list]:
        """Return the `k` nearest vectors in one index block for each query in one query block."""
        results = {name: [] for name in _RESULT_SCHEMA.names}
        k = self.k
        if not (queries.num_rows and index_block.num_rows):
            return results
        ids = index_block["vec_id"].to_numpy()
        vectors = _to_matrix(index_block["vector"])
        codes = np.frombuffer(
            b"".join(index_block["code"].to_pylist()), np.uint8
        ).reshape(len(ids), -1)
        corrections = (
            index_block["radius"].to_numpy(),
            index_block["alignment"].to_numpy(),
        )
        centroid = self.cells.centres[index_block["cell"][0].as_py()]

        def compute_distances(query: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return np.sqrt(((vectors[indices] - query) ** 2).sum(axis=1))

        for batch in queries.to_batches(max(MAX_PAIRS_PER_BATCH // len(ids), 1)):
            query_matrix = _to_matrix(batch["vector"])
            estimates, errors = self.quantiser.estimate(
                query_matrix - centroid, codes, *corrections
            )
            for query_id, query, estimate, error in zip(
                batch["vec_id"].to_pylist(), query_matrix, estimates, errors
            ):
                candidates = np.flatnonzero(ids != query_id)
                if len(candidates) > 3 * k:
                    shortlist = candidates[
                        np.argpartition(estimate[candidates], 3 * k)[: 3 * k]
                    ]
                    # Vectors equal to the centroid have zero error, so add a tolerance to stop rounding breaking ties.
                    cutoff = np.sort(compute_distances(query, shortlist))[
                        k - 1
                    ] ** 2 * (1 + 1e-9)
                    candidates = np.union1d(
                        shortlist,
                        candidates[
                            ~((estimate - self.confidence * error)[candidates] > cutoff)
                        ],
                    )
                exact_distances = compute_distances(query, candidates)
                top_k = np.lexsort((ids[candidates], exact_distances))[:k]
                results["query_id"] += [query_id] * len(top_k)
                results["vec_id"] += ids[candidates[top_k]].tolist()
                results["score"] += exact_distances[top_k].tolist()
        return results


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and exact Euclidean `score` for each query's approximate `k` nearest.

    `queries` has the same columns as the indexed table, and a query never matches its own id. A vector is
    reranked if it could be in the top `k` within `confidence` standard errors. Ties go to the smaller id.

    Invalid queries produce no rows, and a query with fewer than `k` candidates returns all of them.
    Duplicate ids on either side are deduplicated, keeping the minimum distance.
    """
    searcher = _NeighbourSearch(
        index.cells, index.quantiser, k, confidence, block_values
    )
    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(size("vector") == index.quantiser.dimension)
        .distinct()
    )
    return searcher.nearest(searcher.visits(valid_queries, index.rows), index.rows)
