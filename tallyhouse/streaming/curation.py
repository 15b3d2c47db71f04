"""Streaming curation of incoming raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.periods import has_period
from tallyhouse.operators.decoding import filter_with_period, to_packed
from tallyhouse.operators.packing import unpack
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sinks.tree import rebalance_for_write, get_stream_write_settings
from tallyhouse.spec import Spec
from tallyhouse.streaming.runner import StreamOptions, start


def start_curation(
    raw_df: DataFrame,
    target_path: str,
    quarantine_path: str,
    options: StreamOptions,
    spec: Spec = HOUSEHOLD,
) -> list[StreamingQuery]:
    """Decode incoming rows and append them, with ``row_id``, to the dataset at ``target_path``.

    Rows without a period are written unchanged to ``quarantine_path``. Both outputs use Spark's
    file sink metadata log, which hides a failed batch's files from readers. This stream must
    therefore be the dataset's only writer, and batch jobs refuse to modify it.
    """
    spark = raw_df.sparkSession
    partition_by = spec.partition_by
    curated_df = unpack(
        rebalance_for_write(
            to_packed(filter_with_period(raw_df, spec), ["row_id"], spec), partition_by
        )
    )
    curated_writer = curated_df.writeStream.format("parquet").partitionBy(*partition_by)
    quarantine_writer = raw_df.filter(~has_period(spec)).writeStream.format("parquet")
    settings = get_stream_write_settings(spark)
    return [
        start(
            spark,
            curated_writer.option("path", target_path),
            options,
            "curated",
            settings,
        ),
        start(
            spark,
            quarantine_writer.option("path", quarantine_path),
            options,
            "quarantine",
        ),
    ]
