"""Pairwise comparison of the rows in a group, using tiles of bounded size.

Large groups are hash-partitioned into blocks. A tile holds one or two blocks, and each pair of rows
is compared in exactly one tile, so no task has to load the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_tile(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group ``df`` by ``keys`` and tile.

    Rows flagged ``settled`` need not be compared with each other. They are hash-partitioned by
    ``node`` into the group's ``n_settled`` blocks, and the other rows into its ``n_open`` blocks.
    """
    is_settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    node_hash = F.hash("node")
    block = F.when(is_settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    paired_blocks = F.sequence(
        F.lit(0), n_open + F.when(is_settled, 0).otherwise(n_settled) - 1
    )
    replicated = (
        df.filter(n_open > 0)
        .withColumn("part", block)
        .withColumn("with", F.explode(paired_blocks))
    )
    tile_columns = {
        "low_part": F.least("part", "with"),
        "high_part": F.greatest("part", "with"),
    }
    tiled = replicated.withColumns(tile_columns).drop(
        "with", "settled", "n_open", "n_settled"
    )
    # Repartition, or Spark would reuse an earlier shuffle on ``keys`` and run a group in one task.
    return tiled.repartition(*keys, *tile_columns).groupBy(*keys, *tile_columns)


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of the pairs to compare."""
    block_ids = tile["part"].to_numpy()
    low = tile["low_part"][0].as_py()
    high = tile["high_part"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    pair_mask = np.ones((len(left), len(right)), bool)
    return left, right, np.triu(pair_mask, 1) if low == high else pair_mask
