"""Helpers for combining and reshaping columns."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sql_text import spark_literal

_MASK_BITS = 63


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def constant_array(values: Iterable[object], element_type: str = "string") -> Column:
    """Build an array literal with a single JVM call instead of one per value."""
    literals = ", ".join(map(spark_literal, values))
    return F.expr(f"CAST(array({literals}) AS array<{element_type}>)")


def position_in(text: Column, choices: Collection[str]) -> Column:
    """Return the 1-based index of ``text`` among a few ``choices``; 0 if absent, null if null.

    ``find_in_set`` compiles to a single call. A map or array lookup adds a loop to the
    generated code for every column, which makes decoding a wide row several times slower.
    """
    if choices and not any("," in choice for choice in choices):
        return F.find_in_set(text, F.lit(",".join(choices)))
    return F.array_position(constant_array(choices), text).cast("int")


def pack_text_columns(columns: Iterable[str]) -> Column:
    """Serialize string columns into one compact value for exact comparison."""
    return F.to_json(F.array(*columns))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def first_matching_case(
    cases: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Return the key of the first true condition in ``cases``."""
    (first_value, first_condition), *remaining_cases = cases.items()
    case_expr = F.when(first_condition, first_value)
    for value, condition in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def bit_mask(conditions: Iterable[Column]) -> Column:
    """Build an integer bitmask with bit ``i`` set if the ``i``-th condition is true."""
    indexed_conditions = list(enumerate(conditions))
    if len(indexed_conditions) > _MASK_BITS:
        raise ValueError(f"at most {_MASK_BITS} conditions can be checked at once")
    return sum_of(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in indexed_conditions
    )


def bit_masks(conditions: Iterable[Column]) -> Column:
    """Pack any number of conditions into an array of :func:`bit_mask` values."""
    condition_list = list(conditions)
    starts = range(0, len(condition_list), _MASK_BITS)
    return F.array(
        *[bit_mask(condition_list[start : start + _MASK_BITS]) for start in starts]
    )


def any_bit(masks: Column) -> Column:
    return F.array_max(masks) > 0


def has_bit(masks: Column, index: Column) -> Column:
    """Check whether the bit at 0-based ``index`` is set in a :func:`bit_masks` array."""
    return (
        F.bit_get(F.get(masks, (index / _MASK_BITS).cast("int")), index % _MASK_BITS)
        == 1
    )


def names_in_masks(masks: Column, names: Sequence[str]) -> Column:
    """Return an array of the ``names`` whose bits are set in a :func:`bit_masks` array."""
    return F.filter(constant_array(names), lambda _, index: has_bit(masks, index))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator that expands each input row into ``rows`` of columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, regardless of later use.

    After ``withColumns``, Spark inlines an expression into every filter that references it. It
    does not inline across a generator.
    """
    return df.select("*", explode_rows([columns]))


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, with downstream operations compiled into a separate method.

    Spark fuses a chain of projections into one method, and the JVM does not JIT-compile methods
    over 8,000 bytes. A generator starts a new method.
    """
    return with_computed(df, {"_unused": F.lit(0)}).drop("_unused")


def share_within(count_column: str, group_columns: Sequence[str]) -> Column:
    """Divide ``count_column`` by its group total. Use only on aggregates with few rows per group."""
    return F.col(count_column) / F.sum(count_column).over(
        Window.partitionBy(*group_columns)
    )
