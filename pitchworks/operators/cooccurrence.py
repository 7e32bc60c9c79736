"""Exact top-k item co-occurrence that scales to very large baskets."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    zeroifnull,
)

from pitchworks.functions.columns import hash_bucket
from pitchworks.operators.ranking import top_k
from pitchworks.session import checkpoint

# Approximate limits per comparison block: the number of masks, and the total basket IDs in them.
_BLOCK_MASKS, _BLOCK_BASKETS = 1_000, 1_000_000


def top_cooccurring_items(
    basket_items: DataFrame, min_shared: int, top_n: int, tile_items: int = 256
) -> DataFrame:
    """Return `item`, `rank`, `other`, `shared` and `jaccard` for input rows of `basket`, `item`.

    For each item, keeps the `top_n` other items that share at least `min_shared` baskets with it,
    ranked by shared basket count and then by name.

    Small baskets are counted pairwise, in tiles of about `tile_items` items per side. Larger baskets
    are never exploded into pairs, however many there are. Instead, each item gets a mask (the sorted
    IDs of the large baskets containing it), and intersecting two masks gives the pair's shared count.
    """
    basket_items = checkpoint(basket_items.select("basket", "item").distinct())
    item_counts = checkpoint(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_shared)
    )
    basket_items = basket_items.join(item_counts, "item", "left_semi")
    basket_sizes = checkpoint(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    is_large = col("size") > tile_items
    large_baskets = checkpoint(
        basket_sizes.filter(is_large).select(
            "basket", monotonically_increasing_id().alias("giant")
        )
    )

    pairs = _count_pairs(
        basket_items.join(basket_sizes.filter(~is_large), "basket"), tile_items
    )
    if not large_baskets.isEmpty():
        mask = sort_array(collect_list("giant"))
        masks = (
            basket_items.join(large_baskets, "basket")
            .groupBy("item")
            .agg(mask.alias("mask"))
        )
        pairs = _add_large_basket_pairs(pairs, checkpoint(masks), min_shared, top_n)

    frequent_pairs = pairs.filter(col("shared") >= min_shared)
    top_pairs = top_k(
        frequent_pairs, ["item"], [desc("shared"), "other"], top_n, "rank"
    )
    union_size = col("baskets") + col("other_baskets") - col("shared")
    return (
        top_pairs.join(item_counts, "item")
        .join(item_counts.toDF("other", "other_baskets"), "other")
        .select(
            "item",
            "rank",
            "other",
            "shared",
            (col("shared") / union_size).alias("jaccard"),
        )
    )


def _count_pairs(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Count shared baskets for both orderings of each pair. Pairs are pre-aggregated before the shuffle."""
    num_buckets = ceil(col("size") / tile_items).cast("int")
    bucketed_items = basket_items.groupBy(
        "basket",
        num_buckets.alias("strips"),
        hash_bucket(num_buckets, "item").alias("strip"),
    ).agg(collect_list("item").alias("items"))
    other_bucket = explode(sequence(lit(0), col("strips") - 1))
    tiles = (
        bucketed_items.withColumn("facing", other_bucket)
        .groupBy(
            "basket",
            least("strip", "facing").alias("low"),
            greatest("strip", "facing").alias("high"),
        )
        .agg(
            expr("first(items) FILTER (WHERE strip <= facing)").alias("lows"),
            expr("first(items) FILTER (WHERE strip >= facing)").alias("highs"),
        )
    )
    return (
        tiles.withColumn("a", explode("lows"))
        .withColumn("b", explode("highs"))
        .filter("low < high OR a < b")
        .groupBy(least("a", "b").alias("first"), greatest("a", "b").alias("second"))
        .agg(count("*").alias("shared"))
        .selectExpr("stack(2, first, second, second, first) AS (item, other)", "shared")
    )


def _add_large_basket_pairs(
    pairs: DataFrame, masks: DataFrame, min_shared: int, top_n: int
) -> DataFrame:
    """Add large baskets to the pair counts, including candidate pairs that occur only in large baskets."""
    candidates = masks.join(
        _top_items_by_mask(masks.filter(size("mask") >= min_shared), top_n + 1), "mask"
    )
    candidates = candidates.filter("item != other")
    shared_large_count = zeroifnull(array_size(array_intersect("mask", "other_mask")))
    return (
        pairs.unionByName(candidates.select("item", "other", lit(0).alias("shared")))
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
        .join(masks, "item", "left")
        .join(masks.toDF("other", "other_mask"), "other", "left")
        .select("item", "other", (col("shared") + shared_large_count).alias("shared"))
    )


def _top_items_by_mask(masks: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` co-occurring items for each mask, counting only large baskets.

    Items with the same mask tie, so only the first `top_n` of them by name are candidates. Each pair of
    mask blocks forms a tile, which counts shared baskets with a matrix product and emits only its top items.
    """
    candidates = checkpoint(top_k(masks, ["mask"], ["item"], top_n, "place"))
    num_rows, num_basket_ids = candidates.agg(count("*"), F.sum(size("mask"))).first()
    num_blocks = math.ceil(
        max(num_rows / _BLOCK_MASKS, (num_basket_ids or 1) / _BLOCK_BASKETS)
    )
    own_block = hash_bucket(num_blocks, "mask")
    all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
    queries = candidates.filter(col("place") == 1).select("item", "mask")

    def find_top_items_in_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("item")
        mask_arrays = [table["mask"].combine_chunks() for table in (left, right)]
        common_ids = np.intersect1d(*(array.flatten() for array in mask_arrays))
        shared_counts = np.zeros((len(left), len(right)))
        for start in range(0, len(common_ids), _BLOCK_MASKS):
            batch_ids = common_ids[start : start + _BLOCK_MASKS]
            matrices = []
            for array in mask_arrays:
                basket_ids = array.flatten().to_numpy()
                matrix = np.zeros((len(array), len(batch_ids)), np.float32)
                in_batch = np.isin(basket_ids, batch_ids)
                matrix[
                    array.value_parent_indices().to_numpy()[in_batch],
                    np.searchsorted(batch_ids, basket_ids[in_batch]),
                ] = 1
                matrices.append(matrix)
            shared_counts += matrices[0] @ matrices[1].T
        top_idx = np.argsort(-shared_counts, axis=1, kind="stable")[:, :top_n]
        left_idx, rank_idx = np.nonzero(np.take_along_axis(shared_counts, top_idx, 1))
        right_idx = top_idx[left_idx, rank_idx]
        return pa.table(
            [
                left["item"].take(left_idx),
                right["item"].take(right_idx),
                shared_counts[left_idx, right_idx],
            ],
            ["item", "other", "n"],
        )

    item_type = masks.schema["item"].dataType.simpleString()
    left = queries.select(
        "*", own_block.alias("row"), all_blocks.alias("column")
    ).groupBy("row", "column")
    right = candidates.select(
        "item", "mask", all_blocks.alias("row"), own_block.alias("column")
    ).groupBy("row", "column")
    tile_results = left.cogroup(right).applyInArrow(
        find_top_items_in_tile, f"item {item_type}, other {item_type}, n double"
    )
    return (
        top_k(tile_results, ["item"], [desc("n"), "other"], top_n, "place")
        .join(queries, "item")
        .select("mask", "other")
    )
