"""Join helpers with explicit handling of null keys, large lookup tables and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.shapes import all_of

BROADCAST_LIMIT_SETTING = "spark.tallyhouse.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
NUM_SALT_BUCKETS = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``join_keys`` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Check whether ``lookup_df`` is within the broadcast size limit.

    Measuring it triggers a scan, so it should be cheap to read again.
    """
    limit_bytes = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)
        )
    )
    size_bytes = lookup_df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    return (size_bytes or 0) <= limit_bytes


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup_df`` fits the size limit. Intended for joins on unique keys.

    Larger tables get a sort-merge join hint. Without it, Spark would rely on its own estimate,
    which is based on compressed file size, and might broadcast the table anyway.
    """
    return (
        F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df.hint("merge")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join of a large DataFrame to a lookup table with unique keys.

    The lookup is broadcast if it fits the size limit. Otherwise the join is salted with a hash of
    the ``spread_by`` columns, so that a skewed key cannot overload a single task.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [*join_keys, "_salt"], how
    ).drop("_salt")
