"""Find each row's successor in a global sort order without a single-partition window."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RANGES_PER_PARTITION = 128
MAX_RANGES = 2**18
MIN_ROWS_PER_RANGE = 16


def with_next_row(df: DataFrame, key: str) -> DataFrame:
    """Add a ``next`` struct holding the next row in ``key`` order, wrapping around at the end.

    Keys must be non-null. Rows with equal keys are consecutive. Rows are range-partitioned on
    boundary keys sampled by hash. Each boundary row is also replicated to the preceding range, so
    only one shuffle is needed.
    """
    bounds = _sample_range_bounds(df.select(F.col(key).alias("key")))
    key_type = df.schema[key].dataType
    starts = F.from_json(F.lit(json.dumps(bounds)), ArrayType(key_type))
    search_steps = F.array(
        *(F.lit(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1))
    )
    range_index = F.aggregate(
        search_steps,
        F.lit(0),
        lambda i, step: F.when(
            F.get(starts, i + step) <= F.col(key), i + step
        ).otherwise(i),
    )
    bucketed = df.select(F.struct("*").alias("row"), range_index.alias("home"))
    is_boundary = F.get(starts, F.col("home")) == F.col("row")[key]
    replica_flags = F.when(is_boundary, F.lit([False, True])).otherwise(F.lit([False]))
    replicated = bucketed.withColumn("lent", F.explode(replica_flags)).withColumn(
        "range",
        F.pmod(F.col("home") - F.col("lent").cast("int"), F.lit(max(len(bounds), 1))),
    )
    range_window = Window.partitionBy("range").orderBy("lent", F.col("row")[key])
    with_next = replicated.withColumn("next", F.lead("row").over(range_window))
    return with_next.filter(~F.col("lent")).select("row.*", "next")


def _sample_range_bounds(keys: DataFrame) -> list:
    """Return sorted range boundaries as JSON values.

    Includes the minimum key and, on average, at most ``MAX_RANGES`` sampled keys.
    """
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(RANGES_PER_PARTITION * n_partitions, MAX_RANGES)
    rows_per_range = max(keys.count() // n_ranges, MIN_ROWS_PER_RANGE)
    sampled_keys = F.collect_set(
        F.when(F.xxhash64("key") % rows_per_range == 0, F.col("key"))
    )
    bounds = F.array_compact(F.array_union(sampled_keys, F.array(F.min("key"))))
    return json.loads(keys.select(F.to_json(F.sort_array(bounds))).first()[0])
