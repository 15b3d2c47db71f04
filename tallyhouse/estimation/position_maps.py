"""Infer position maps for headerless deliveries by profiling deliveries with headers.

The reference profile records each expected field's value shapes, the dependencies between fields
and their usual order. Spark aggregates all lines into shape co-occurrence counts. One task per
delivery then matches its columns to the fields using only those counts.

Field indices (including the ``at`` column) are zero-based; a column's ``position`` is one-based.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.audits.deliveries import validate_deliveries
from tallyhouse.estimation.matching import ReferenceProfile, ColumnMatcher
from tallyhouse.functions.shapes import first_matching_case, position_in
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.sources.deliveries import (
    Delivery,
    build_arguments_df,
    parse_data_lines,
    describe_files,
    field_at,
)
from tallyhouse.sources.tables import collect_control_rows
from tallyhouse.spec import Codebook, Spec
from tallyhouse.workspace import pickle_module_by_value

# Minimum log odds margin over every alternative for an inferred column to be added to a map.
MIN_MARGIN = 4.0

_N_SHAPES = 16
_PROPOSAL_SCHEMA = (
    "delivery_id bigint, field_name string, position int, status string, "
    "similarity double, margin double, index_map string"
)


def propose_position_maps(
    lines_df: DataFrame, deliveries: Sequence[Delivery], spec: Spec = HOUSEHOLD
) -> DataFrame:
    """Propose field positions for headerless deliveries with an invalid or incomplete map.

    Returns one row per delivery and expected field, with one of these ``status`` values:

    * ``given``: the map already has a usable position, which is kept.
    * ``inferred``: an unassigned column is clearly the best match.
    * ``ambiguous``: the best match has a narrow margin and needs manual review.
    * ``not_found``: no column was matched, and ``position`` is null.

    ``similarity`` is the overlap of the column's and the field's shape distributions, from 0 to 1.
    ``margin`` is the log odds against the best assignment that maps the field differently.
    ``index_map`` holds the delivery's given and inferred positions as JSON.
    """
    files_df = describe_files(lines_df, deliveries, spec)
    invalid_deliveries = _find_deliveries_with_invalid_map(files_df, deliveries, spec)

    def parse_deliveries(
        selected: Sequence[Delivery], metadata_df: DataFrame
    ) -> DataFrame:
        is_selected = F.col("delivery_id").isin(
            [delivery.delivery_id for delivery in selected]
        )
        return parse_data_lines(
            lines_df.where(is_selected), metadata_df.where(is_selected)
        )

    for module in (__name__, ColumnMatcher.__module__):
        pickle_module_by_value(module)
    header_deliveries = [delivery for delivery in deliveries if delivery.options.header]
    reference = _build_reference_profile(
        parse_deliveries(header_deliveries, files_df), files_df, spec
    )

    widths_df = files_df.groupBy("delivery_id").agg(F.max("n_fields").alias("width"))
    values = F.slice("fields", 1, F.col("width"))
    counts_df = _pair_counts(
        parse_deliveries(invalid_deliveries, files_df.join(widths_df, "delivery_id")),
        values,
        spec,
    )
    maps_df = build_arguments_df(lines_df.sparkSession, invalid_deliveries, spec).join(
        widths_df, "delivery_id", "left"
    )
    schema = StructType.fromDDL(_PROPOSAL_SCHEMA)
    field_names = spec.headers
    return (
        maps_df.groupBy("delivery_id")
        .cogroup(counts_df.groupBy("delivery_id"))
        .applyInArrow(
            lambda map_table, counts_table: pa.Table.from_pylist(
                _build_proposal_rows(
                    reference, field_names, map_table.to_pylist()[0], counts_table
                ),
                to_arrow_schema(schema),
            ),
            schema,
        )
    )


def _find_deliveries_with_invalid_map(
    files_df: DataFrame, deliveries: Sequence[Delivery], spec: Spec
) -> list[Delivery]:
    headerless = [delivery for delivery in deliveries if not delivery.options.header]
    results = collect_control_rows(
        validate_deliveries(files_df, headerless, spec), "deliveries"
    )
    invalid_ids = {
        row.delivery_id for row in results if row.missing_fields or row.bad_positions
    }
    return [delivery for delivery in headerless if delivery.delivery_id in invalid_ids]


def _classify_value_shape(value: Column, spec: Spec) -> Column:
    """Return a value's shape ID: 0-9 for that single digit, then 10-15 for empty, text, a known
    code, or a number of two, three or more digits. A field missing from the line gets -1.
    """
    codebooks = [
        field.rule for field in spec.fields if isinstance(field.rule, Codebook)
    ]
    known_codes = sorted({code for codebook in codebooks for code in codebook.entries})
    is_digits = F.ltrim(value, F.lit("0123456789")) == ""
    length = F.octet_length(value)
    conditions = [
        length == 0,
        ~is_digits,
        position_in(value, known_codes) > 0,
        length == 2,
        length == 3,
    ]
    other_shape = first_matching_case(
        dict(enumerate([*conditions, length > 3], start=10)), -1
    )
    return F.when(is_digits & (length == 1), value.cast("int")).otherwise(other_shape)


def _pair_counts(lines_df: DataFrame, values: Column, spec: Spec) -> DataFrame:
    """Count co-occurrences per delivery. ``left`` and ``right`` each encode a column and shape."""
    shapes_df = lines_df.select(
        "delivery_id",
        F.transform(values, lambda value: _classify_value_shape(value, spec)),
    )
    batch_counts_df = shapes_df.mapInArrow(
        _count_pairs, "delivery_id long, left long, right long, n long"
    )
    return batch_counts_df.groupBy("delivery_id", "left", "right").agg(
        F.sum("n").alias("n")
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each batch's co-occurrences by matrix product to avoid exploding lines into pairs."""
    for batch in batches:
        for delivery_id in batch[0].unique():
            lines = batch[1].filter(pc.equal(batch[0], delivery_id))
            shapes = lines.flatten().to_numpy()
            line_idx = lines.value_parent_indices().to_numpy()
            keys = (
                np.arange(len(line_idx)) - np.searchsorted(line_idx, line_idx)
            ) * _N_SHAPES + shapes
            keys, key_idx = np.unique(keys[shapes >= 0], return_inverse=True)
            one_hot = np.zeros((len(lines), len(keys)), np.float32)
            one_hot[line_idx[shapes >= 0], key_idx] = 1
            counts = (one_hot.T @ one_hot).astype(np.int64)
            left, right = np.nonzero(counts)
            yield pa.record_batch(
                {
                    "delivery_id": pa.repeat(delivery_id, len(left)),
                    "left": keys[left],
                    "right": keys[right],
                    "n": counts[left, right],
                }
            )


def _to_dense_counts(pairs: pa.Table, n_columns: int) -> np.ndarray:
    counts = np.zeros((n_columns * _N_SHAPES,) * 2)
    if pairs.num_rows:
        counts[pairs["left"].to_numpy(), pairs["right"].to_numpy()] = pairs[
            "n"
        ].to_numpy()
    return counts.reshape(n_columns, _N_SHAPES, n_columns, _N_SHAPES)


def _build_reference_profile(
    lines_df: DataFrame, files_df: DataFrame, spec: Spec
) -> ReferenceProfile:
    """Build the reference profile, collecting at most one row per pair of (field, shape) keys."""
    counts_df = _pair_counts(lines_df, F.transform("positions", field_at), spec)
    pooled_counts = (
        counts_df.groupBy("left", "right").agg(F.sum("n").alias("n")).toArrow()
    )
    headers_df = files_df.where(F.col("header_line_no").isNotNull())
    positions_df = headers_df.select(
        F.posexplode("positions").alias("at", "position")
    ).dropna()
    usual_columns = np.full(len(spec.headers), -1)
    for field_idx, position in (
        positions_df.groupBy("at").agg(F.mode("position", deterministic=True)).collect()
    ):
        usual_columns[field_idx] = position - 1
    return ReferenceProfile(
        _to_dense_counts(pooled_counts, len(spec.headers)), usual_columns
    )


def _build_proposal_rows(
    reference: ReferenceProfile,
    field_names: Sequence[str],
    delivery: dict,
    pairs: pa.Table,
) -> list:
    width = delivery["width"] or 0
    given = np.array(
        [pos - 1 if pos and pos <= width else width for pos in delivery["mapped_at"]]
    )
    matcher = ColumnMatcher(reference, _to_dense_counts(pairs, width), given)
    rows = []
    for field_idx, (column, margin) in enumerate(zip(*matcher.best())):
        row = {"field_name": field_names[field_idx], "status": "not_found"}
        if column < width:
            similarity = round(matcher.similarity[field_idx, column], 6)
            row |= {
                "position": int(column) + 1,
                "similarity": similarity,
                "status": "given",
            }
        if column != given[field_idx]:
            status = "inferred" if margin >= MIN_MARGIN else "ambiguous"
            row |= {"margin": round(margin, 6), "status": status}
        rows.append(row)
    index_map = {
        r["field_name"]: r["position"]
        for r in rows
        if r["status"] in ("given", "inferred")
    }
    delivery_values = {
        "delivery_id": delivery["delivery_id"],
        "index_map": json.dumps(index_map, sort_keys=True),
    }
    return [row | delivery_values for row in rows]
