"""Approximate nearest neighbour search using an inverted file (IVF) index."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pandas_udf,
    sequence,
    when,
    xxhash64,
)

from pitchworks.functions.columns import hash_bucket
from pitchworks.operators.ranking import top_k
from pitchworks.operators.reshape import union_all
from pitchworks.session import checkpoint

# Limits both broadcasts, which hold one row per cell: about 10 MB for vectors of a few dozen doubles.
MAX_CELLS = 32_768
MIN_CELL_POINTS = 256

_MAX_PRODUCTS_PER_BATCH = 1 << 17


def nearest_neighbours(
    points: DataFrame, count: int, probes: int = 8, tile_points: int = 16_384
) -> DataFrame:
    """Return `point`, `rank`, `neighbour` and exact Euclidean `distance` for input rows of `point`, `vector`.

    About sqrt(n) vectors are sampled as centres. Each point is indexed in the cell of its nearest
    centre and exhaustively searches the cells of its `probes` nearest centres. Large cells are split
    into tiles of about `tile_points` candidates by `tile_points` queries.
    """
    points = checkpoint(points.select("point", col("vector").cast("array<double>")))
    centres = sample_centres(points)
    # Every cell contains at least its centre, so probing count + 1 cells always yields enough neighbours.
    probe_cells = nearest_cells(points, centres, max(probes, count + 1))
    assigned_df = checkpoint(points.withColumn("cells", probe_cells))

    # Among duplicate vectors, only those with the lowest IDs can be returned as neighbours.
    candidates = top_k(assigned_df, ["vector"], ["point"], count + 1, "copy").select(
        "point", "vector", col("cells")[0].alias("cell"), lit(True).alias("resident")
    )
    queries = assigned_df.select(
        "point", "vector", explode("cells").alias("cell"), lit(False).alias("resident")
    )
    tile_results = _search(
        _assign_tiles(candidates.unionByName(queries), tile_points), count
    )
    return top_k(
        tile_results, ["point"], ["distance", "neighbour"], count, "rank"
    ).select("point", "rank", "neighbour", "distance")


def top_dot_products(
    queries: DataFrame, candidates: DataFrame, count: int, tile_points: int = 16_384
) -> DataFrame:
    """Return each query's top `count` candidates by dot product as `point`, `rank`, `neighbour` and `product`.

    Both inputs have `point`, `vector` (floats) and `cell`, and are read twice. A query has one row per
    cell that it searches, with the candidate IDs to exclude in the array `barred`. Ties are broken by
    the lower ID. Each tile emits only the top `count` candidates per query.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("point")
        ids = tile["point"].to_numpy().astype(np.int64)
        is_candidate = tile["resident"].to_numpy()
        vectors = (
            tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        candidate_ids = ids[is_candidate]
        query_ids = ids[~is_candidate]
        candidate_matrix = vectors[is_candidate].T.copy()
        query_vectors = vectors[~is_candidate]
        exclusions = tile["barred"].filter(~is_candidate).combine_chunks()
        k = min(count, len(candidate_ids))
        batch_size = _MAX_PRODUCTS_PER_BATCH // (len(candidate_ids) + 1) + 1
        top_ids, top_products = (
            np.empty((len(query_ids), k), dtype=dtype)
            for dtype in (np.int64, np.float32)
        )
        for start in range(0, len(query_ids) if k else 0, batch_size):
            batch = slice(start, start + batch_size)
            # Sum in a fixed order, unlike a matrix product, so identical vectors tie regardless of position.
            products = np.zeros(
                (len(query_vectors[batch]), len(candidate_ids)), dtype=np.float32
            )
            for query_coords, candidate_coords in zip(
                query_vectors[batch].T, candidate_matrix
            ):
                products += query_coords[:, None] * candidate_coords
            row_idx = np.arange(len(products))
            excluded_ids = exclusions[batch].flatten().to_numpy()
            excluded_rows = np.repeat(
                row_idx, exclusions[batch].value_lengths().to_numpy()
            )
            excluded_cols = np.searchsorted(candidate_ids, excluded_ids) % len(
                candidate_ids
            )
            in_tile = candidate_ids[excluded_cols] == excluded_ids
            products[excluded_rows[in_tile], excluded_cols[in_tile]] = -np.inf
            for rank in range(k):
                best_idx = products.argmax(axis=1)
                top_ids[batch, rank], top_products[batch, rank] = (
                    candidate_ids[best_idx],
                    products[row_idx, best_idx],
                )
                products[row_idx, best_idx] = -np.inf
        pairs = pa.table(
            {
                "point": np.repeat(query_ids, k),
                "neighbour": top_ids.ravel(),
                "product": top_products.ravel(),
            }
        )
        return pairs.filter(top_products.ravel() > -np.inf)

    cell_points = union_all(
        [
            candidates.withColumn("resident", lit(True)),
            queries.withColumn("resident", lit(False)),
        ]
    )
    tiles = _assign_tiles(cell_points, tile_points).groupBy("cell", "row", "column")
    tile_results = tiles.applyInArrow(
        search_tile, "point bigint, neighbour bigint, product float"
    )
    return top_k(
        tile_results, ["point"], [desc("product"), "neighbour"], count, "rank"
    ).select("point", "rank", "neighbour", "product")


def sample_centres(points: DataFrame) -> np.ndarray:
    """Sample about sqrt(n) distinct vectors from the n `points` as cell centres, up to `MAX_CELLS`."""
    num_points = points.count()
    num_cells = min(
        math.isqrt(num_points), num_points // MIN_CELL_POINTS + 1, MAX_CELLS
    )
    sample_df = (
        points.select("vector").distinct().orderBy(xxhash64("vector")).limit(num_cells)
    )
    return np.array([row.vector for row in sample_df.collect()])


def nearest_cells(points: DataFrame, centres: np.ndarray, probes: int) -> Column:
    """Return the indices of the `probes` centres nearest to each row's `vector`, nearest first."""
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres)

    @pandas_udf("array<int>")
    def find_nearest_cells(vectors: pd.Series) -> pd.Series:
        centre_vectors = broadcast_centres.value
        cells = []
        sq_norms = np.square(centre_vectors).sum(axis=1)
        for start in range(0, len(vectors), 256):
            distance_scores = (
                sq_norms
                - 2 * np.stack(vectors.values[start : start + 256]) @ centre_vectors.T
            )
            nearest_idx = np.sort(
                np.argpartition(distance_scores, min(probes, len(centre_vectors)) - 1)[
                    :, :probes
                ]
            )
            order = np.argsort(
                np.take_along_axis(distance_scores, nearest_idx, 1), kind="stable"
            )
            cells.extend(np.take_along_axis(nearest_idx, order, 1).astype(np.int32))
        return pd.Series(cells)

    return find_nearest_cells("vector")


def _assign_tiles(cell_points: DataFrame, tile_points: int) -> DataFrame:
    """Split each cell into a grid of tiles so that every query-candidate pair occurs in exactly one tile."""
    is_candidate = col("resident")

    def count_buckets(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / tile_points), lit(1)).cast("int")

    grid_sizes = cell_points.groupBy("cell").agg(
        count_buckets(is_candidate).alias("rows"),
        count_buckets(~is_candidate).alias("columns"),
    )
    with_grid_size = cell_points.join(broadcast(grid_sizes), "cell")
    own_bucket = hash_bucket(
        when(is_candidate, col("rows")).otherwise(col("columns")), "point"
    )
    num_replicas = when(is_candidate, col("columns")).otherwise(col("rows"))
    return with_grid_size.withColumn(
        "other", explode(sequence(lit(0), num_replicas - 1))
    ).select(
        "cell",
        when(is_candidate, own_bucket).otherwise(col("other")).alias("row"),
        when(is_candidate, col("other")).otherwise(own_bucket).alias("column"),
        *cell_points.drop("cell").columns,
    )


def _search(tiles: DataFrame, count: int) -> DataFrame:
    """Return up to `count + 1` nearest candidates per query and tile; other pairs are dropped within the task."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("point")
        ids = tile["point"].to_numpy()
        is_candidate = tile["resident"].to_numpy()
        vectors = (
            tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        candidate_idx = np.flatnonzero(is_candidate)
        query_idx = np.flatnonzero(~is_candidate)
        candidate_vectors = vectors[candidate_idx]
        k = min(count + 1, len(candidate_idx))
        sq_norms = np.square(candidate_vectors).sum(axis=1)
        nearest_idx = np.empty((len(query_idx), k), dtype=np.int64)
        for start in range(0, len(query_idx) if k else 0, 256):
            distance_scores = (
                sq_norms
                - 2 * vectors[query_idx[start : start + 256]] @ candidate_vectors.T
            )
            nearest_idx[start : start + 256] = candidate_idx[
                np.argpartition(distance_scores, k - 1)[:, :k]
            ]
        point_idx = np.repeat(query_idx, k)
        neighbour_idx = nearest_idx.ravel()
        distance = np.linalg.norm(vectors[point_idx] - vectors[neighbour_idx], axis=1)
        pairs = pa.table(
            {
                "point": ids[point_idx],
                "neighbour": ids[neighbour_idx],
                "distance": distance,
            }
        )
        return pairs.filter(ids[point_idx] != ids[neighbour_idx])

    return tiles.groupBy("cell", "row", "column").applyInArrow(
        search_tile, "point bigint, neighbour bigint, distance double"
    )
