"""Curate delivered files using per-delivery parameters."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse import folders
from tallyhouse.audits.deliveries import ACCEPTED, validate_deliveries
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sinks.tree import replace_partitions
from tallyhouse.sources.deliveries import Delivery, describe_files, pack_data_lines
from tallyhouse.sources.tables import create_control_df, collect_control_rows
from tallyhouse.sources.tree import (
    Partition,
    in_partitions,
    collect_partitions,
    read_dataset_or_empty,
    read_dataset,
)
from tallyhouse.spec import Spec
from tallyhouse.workspace import work_table

log = logging.getLogger(__name__)

DELIVERIES_PER_STEP = 50

# Maps each partition to the (delivered_at, delivery_id) of the latest delivery with rows for it.
PartitionOwners = dict[Partition, tuple[int, int]]


def curate_deliveries(
    lines: DataFrame,
    deliveries: Sequence[Delivery],
    target: str,
    spec: Spec = HOUSEHOLD,
) -> DataFrame:
    """Write each accepted delivery to ``target/delivery_id=N`` and return the combined dataset.

    Rejected deliveries are skipped and the reason is logged. Accepted ones share one Spark write.
    """
    rows, _ = _validate_and_decode(
        lines, describe_files(lines, deliveries, spec), deliveries, spec
    )
    replace_partitions(rows, target, ["delivery_id", *spec.partition_by])
    schema = StructType([rows.schema["delivery_id"], *spec.curated_schema])
    return read_dataset(lines.sparkSession, target, schema)


def backfill(
    lines: DataFrame,
    deliveries: Sequence[Delivery],
    target: str,
    ledger: str,
    per_step: int = DELIVERIES_PER_STEP,
    spec: Spec = HOUSEHOLD,
) -> DataFrame:
    """Replay deliveries into a single dataset and return it.

    Each partition is overwritten by the latest delivery with rows for it. Deliveries are processed
    in batches of ``per_step``, and rows superseded within a batch are not written. Each completed
    batch is checkpointed in the ``ledger``, so a restart repeats at most one batch. The ledger
    also prevents a late-arriving delivery from overwriting a newer one.
    """
    spark = lines.sparkSession
    ids_df = create_control_df(
        spark, [(d.delivery_id,) for d in deliveries], "delivery_id long"
    )
    pending_df = ids_df.join(read_ledger(spark, ledger, spec), "delivery_id", "anti")
    pending_ids = {
        row.delivery_id
        for row in collect_control_rows(pending_df, "deliveries", len(deliveries))
    }
    pending = sorted(
        (d for d in deliveries if d.delivery_id in pending_ids), key=lambda d: d.turn
    )
    for start in range(0, len(pending), per_step):
        batch = pending[start : start + per_step]
        _record(
            spark,
            ledger,
            _apply_delivery_batch(lines, batch, target, ledger, spec),
            spec,
        )
    return read_dataset_or_empty(spark, target, spec.curated_schema)


def read_ledger(spark: SparkSession, ledger: str, spec: Spec = HOUSEHOLD) -> DataFrame:
    """Return one row per processed delivery, with its validation result and partitions."""
    return read_dataset_or_empty(spark, ledger, _ledger_schema(spec))


def _ledger_schema(spec: Spec) -> StructType:
    base_schema = StructType.fromDDL(
        "delivery_id bigint, delivered_at bigint, verdict string, "
        "missing_fields array<string>, bad_positions array<string>"
    )
    return base_schema.add("partitions", ArrayType(spec.schema_of(spec.partition_by)))


def _record(
    spark: SparkSession, ledger: str, entries: Sequence[tuple], spec: Spec
) -> None:
    entries_df = create_control_df(spark, entries, _ledger_schema(spec))
    entries_df.hint("rebalance").write.mode("append").parquet(ledger)


def _apply_delivery_batch(
    lines: DataFrame, batch: Sequence[Delivery], target: str, ledger: str, spec: Spec
) -> list[tuple]:
    """Overwrite partitions whose latest delivery is in ``batch``, and return its ledger entries."""
    decoded, results = _validate_and_decode(
        lines, describe_files(lines, batch, spec), batch, spec
    )
    keys = ["delivery_id", *spec.partition_by]
    partitions_by_id = defaultdict(list)
    with work_table(decoded) as rows:
        for delivery_id, *partition in collect_partitions(rows, keys):
            partitions_by_id[delivery_id].append(tuple(partition))
        owners = _read_partition_owners(
            lines.sparkSession, ledger, set().union(*partitions_by_id.values()), spec
        )
        for delivery in batch:
            _update_partition_owners(
                owners, partitions_by_id[delivery.delivery_id], delivery.turn
            )
        to_write = [
            (owner, *partition)
            for partition, (_, owner) in owners.items()
            if owner in results
        ]
        if to_write:
            latest_df = rows.filter(in_partitions(keys, to_write)).drop("delivery_id")
            replace_partitions(latest_df, target, spec.partition_by)

    def build_ledger_entry(delivery: Delivery) -> tuple:
        result = results[delivery.delivery_id]
        details = result.verdict, result.missing_fields, result.bad_positions
        return (
            delivery.delivery_id,
            delivery.delivered_at,
            *details,
            partitions_by_id[delivery.delivery_id],
        )

    return [build_ledger_entry(delivery) for delivery in batch]


def _read_partition_owners(
    spark: SparkSession, ledger: str, partitions: set[Partition], spec: Spec
) -> PartitionOwners:
    """Look up the latest delivery for each of ``partitions``. The ledger can be of any size."""
    if not folders.exists(spark, ledger):
        return {}
    order_key = F.struct("delivered_at", "delivery_id").alias("turn")
    exploded = read_ledger(spark, ledger, spec).select(
        order_key, F.inline("partitions")
    )
    matching = exploded.filter(in_partitions(spec.partition_by, partitions))
    latest = matching.groupBy(*spec.partition_by).agg(F.max("turn"))
    return {
        tuple(row[:-1]): tuple(row[-1])
        for row in collect_control_rows(latest, "partitions")
    }


def _update_partition_owners(
    owners: PartitionOwners, partitions: Iterable[Partition], order_key: tuple[int, int]
) -> None:
    for partition in partitions:
        owners[partition] = max(order_key, owners.get(partition, order_key))


def _validate_and_decode(
    lines: DataFrame, files: DataFrame, deliveries: Sequence[Delivery], spec: Spec
) -> tuple[DataFrame, dict[int, Row]]:
    """Return the decoded rows of accepted deliveries and all validation results by delivery id."""
    results = collect_control_rows(
        validate_deliveries(files, deliveries, spec), "deliveries"
    )
    for result in results:
        if result.verdict != ACCEPTED:
            log.warning("delivery %d %s", result.delivery_id, _format_rejection(result))
    accepted_ids = [
        result.delivery_id for result in results if result.verdict == ACCEPTED
    ]
    rows = pack_data_lines(lines, files, accepted_ids, spec)
    return rows, {result.delivery_id: result for result in results}


def _format_rejection(result: Row) -> str:
    return (
        f"refused as {result.verdict}: missing fields {result.missing_fields}, "
        f"bad positions {result.bad_positions}, "
        f"{result.n_no_period} of {result.n_data} data lines without a period"
    )
