"""Row counts and reconciliation of tables without a primary key.

Tables are multisets: identical rows are different respondents, so duplicates are counted. Counts
are partially aggregated in each task before the shuffle, so skewed groups add no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.answers import count_where
from tallyhouse.functions.shapes import (
    any_bit,
    bit_masks,
    constant_array,
    has_bit,
    with_computed,
)
from tallyhouse.operators.packing import pack, unpack
from tallyhouse.questionnaire import PERIOD

PREVIEW_PERIODS = 50


def count_by(df: DataFrame, keys: Sequence[str], count_column: str = "n") -> DataFrame:
    """Count rows grouped by ``keys``, including null keys. With no keys, return the total."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_column))


def take_ordered(
    df: DataFrame, order_by: Sequence[str], n: int = PREVIEW_PERIODS
) -> DataFrame:
    """Return the first ``n`` rows in ascending order without a full sort."""
    return df.orderBy(*order_by).limit(n)


def preview_period_counts(
    df: DataFrame, period_columns: Sequence[str] = PERIOD, limit: int = PREVIEW_PERIODS
) -> DataFrame:
    """Return the earliest periods with their rank (``place``), row count and the grand total."""
    # The windows are unpartitioned, but they only process one row per period.
    counts = count_by(df, period_columns).withColumn(
        "n_total", F.sum("n").over(Window.partitionBy())
    )
    rank = F.row_number().over(Window.orderBy(*period_columns)).alias("place")
    return take_ordered(counts, period_columns, limit).select(rank, *counts.columns)


def count_by_table(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count rows grouped by ``keys``, with one count column named after each table.

    The tables are unioned and aggregated once, which is null-safe and avoids a join.
    """
    tagged_dfs = [
        df.select(*keys, F.lit(i).alias("_side"))
        for i, df in enumerate(tables.values())
    ]
    counts = [
        count_where(F.col("_side") == i).alias(name) for i, name in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*counts)


def merge_counts(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge tables with different count columns on ``keys``, filling missing counts with 0."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    count_columns = [name for name in union_df.columns if name not in keys]
    totals = [F.sum(name).alias(name) for name in count_columns]
    return union_df.fillna(0, count_columns).groupBy(*keys).agg(*totals)


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return row counts ``left_n``, ``right_n`` and their ``diff`` for each key in either table."""
    counts = count_by_table({"left_n": left, "right_n": right}, keys)
    return counts.withColumn("diff", F.col("left_n") - F.col("right_n"))


def find_mismatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two tables."""
    return reconcile(left, right, left.columns).filter(F.col("diff") != 0).drop("diff")


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per group, ``column_name`` and ``value``, nulls included, in one scan."""
    unpivoted_df = df.unpivot(list(group_by), list(columns), "column_name", "value")
    return count_by(unpivoted_df, [*group_by, "column_name", "value"])


def label_counts(
    curated_df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute :func:`value_counts` for label columns, unpivoting only the distinct packed rows."""
    packed_df = pack(curated_df.select(*group_by, *columns))
    row_counts = unpack(count_by(packed_df, packed_df.columns))
    unpivoted_df = row_counts.unpivot(
        [*group_by, "n"], list(columns), "column_name", "value"
    )
    return unpivoted_df.groupBy(*group_by, "column_name", "value").agg(
        F.sum("n").alias("n")
    )


def unpivot_matching_values(
    df: DataFrame, conditions: Mapping[str, Column], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the values that satisfy their column's condition.

    The result has ``keep_columns``, ``column_name`` and ``value``. Only rows with at least one
    match are exploded, and these are expected to be few.
    """
    match_masks = F.col("_met")
    matched_df = with_computed(df, {"_met": bit_masks(conditions.values())}).filter(
        any_bit(match_masks)
    )
    exploded_df = matched_df.select(
        *keep_columns, "_met", F.posexplode(F.array(*conditions)).alias("_at", "value")
    )
    column_name = F.get(constant_array(conditions), "_at").alias("column_name")
    return exploded_df.filter(has_bit(match_masks, F.col("_at"))).select(
        *keep_columns, column_name, "value"
    )
