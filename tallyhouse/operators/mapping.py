"""Map raw codes to labels using the two tables of a manually maintained mapping workbook.

``column_map`` defines the source field and codebook for each output column, and ``codebooks``
lists the codes. Names and codes are matched by exact string comparison.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.codes import look_up
from tallyhouse.functions.shapes import column_named, first_matching_case
from tallyhouse.operators.counts import count_by, value_counts
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.tables import create_control_df, collect_control_rows
from tallyhouse.workspace import materialise, make_temp_path

log = logging.getLogger(__name__)

MAX_INLINE_CODES = 64
_MAX_LOGGED_CONFLICTS = 100


def deduplicate_codebooks(codebooks: DataFrame) -> DataFrame:
    """Return one row per codebook and code, with its distinct label count in ``n_labels``.

    ``label_text`` is null for codes with conflicting labels.
    """
    complete_entries = codebooks.dropna(subset=["codebook", "raw_code", "label_text"])
    n_labels = F.count_distinct("label_text")
    return complete_entries.groupBy("codebook", "raw_code").agg(
        n_labels.alias("n_labels"),
        F.when(n_labels == 1, F.min("label_text")).alias("label_text"),
    )


def apply_mapping(
    raw_df: DataFrame,
    column_map: DataFrame,
    codebooks: DataFrame,
    targets: Sequence[str] | None = None,
    keep_columns: Sequence[str] = ("row_id",),
    rejected: str | None = None,
) -> DataFrame:
    """Return ``keep_columns`` and one label column per target for every raw row.

    ``targets`` defaults to all targets in ``column_map``. Anything the workbook does not resolve
    becomes null. Missing source fields are logged. All codes with conflicting labels are written to
    the new directory ``rejected`` (by default a temporary one), and a limited number are logged.
    Small codebooks are inlined as expressions, while each larger one requires a lookup join.
    """
    mappings = {
        row.target_column: row
        for row in collect_control_rows(column_map, "mapped columns")
    }
    targets = sorted(mappings) if targets is None else targets
    valid_mappings = _filter_resolvable_mappings(
        raw_df, [mappings[name] for name in targets if name in mappings]
    )
    is_referenced = F.col("codebook").isin(
        [mapping.codebook for mapping in valid_mappings]
    )
    entries = materialise(deduplicate_codebooks(codebooks.filter(is_referenced)))
    _report_conflicts(entries, rejected)
    valid_entries = entries.filter(F.col("label_text").isNotNull())
    small_codebooks, large_codebooks = _split_codebooks_by_size(valid_entries)

    df = raw_df
    columns = dict.fromkeys(targets, F.lit(None).cast("string"))
    for i, mapping in enumerate(valid_mappings):
        code = column_named(mapping.source_field)
        if mapping.codebook in small_codebooks:
            columns[mapping.target_column] = look_up(
                code, small_codebooks[mapping.codebook]
            )
        elif mapping.codebook in large_codebooks:
            codebook_df = valid_entries.filter(F.col("codebook") == mapping.codebook)
            lookup_df = codebook_df.select("raw_code", "label_text").toDF(
                "_code", f"_label_{i}"
            )
            df = join_lookup(
                df.withColumn("_code", code), lookup_df, ["_code"], keep_columns, "left"
            )
            columns[mapping.target_column] = F.col(f"_label_{i}")
    return df.select(
        *keep_columns, *[column.alias(name) for name, column in columns.items()]
    )


def compute_mapping_coverage(
    raw_df: DataFrame, column_map: DataFrame, codebooks: DataFrame
) -> DataFrame:
    """Return the coverage ``status`` of every code in each target's codebook or source field."""
    # Collecting the column map as a control table bounds the broadcast size.
    mapping_rows = collect_control_rows(column_map, "mapped columns")
    mappings = create_control_df(raw_df.sparkSession, mapping_rows, column_map.schema)
    codes = deduplicate_codebooks(codebooks).join(F.broadcast(mappings), "codebook")
    codes = codes.select(
        "target_column", "raw_code", F.lit(0).alias("n_rows"), "n_labels"
    )
    source_fields = sorted(
        {
            mapping.source_field
            for mapping in _filter_resolvable_mappings(raw_df, mapping_rows)
        }
    )
    if source_fields:
        counts = value_counts(raw_df, source_fields).toDF(
            "source_field", "raw_code", "n_rows"
        )
        observed_codes = counts.dropna(subset="raw_code").join(
            F.broadcast(mappings), "source_field"
        )
        codes = codes.union(
            observed_codes.select("target_column", "raw_code", "n_rows", F.lit(0))
        )
    totals = codes.groupBy("target_column", "raw_code").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_labels").alias("n_labels")
    )
    status_conditions = {
        "conflict": F.col("n_labels") > 1,
        "unlisted": F.col("n_labels") == 0,
        "unused": F.col("n_rows") == 0,
    }
    return totals.withColumn("status", first_matching_case(status_conditions, "mapped"))


def _filter_resolvable_mappings(
    raw_df: DataFrame, mappings: Sequence[Row]
) -> list[Row]:
    string_columns = {name for name, dtype in raw_df.dtypes if dtype == "string"}
    for mapping in mappings:
        if mapping.source_field not in string_columns:
            log.warning(
                "%s: source field %s does not exist",
                mapping.target_column,
                mapping.source_field,
            )
    return [mapping for mapping in mappings if mapping.source_field in string_columns]


def _split_codebooks_by_size(
    entries: DataFrame,
) -> tuple[dict[str, dict[str, str]], set[str]]:
    """Return the contents of the codebooks small enough to inline, and the names of the rest."""
    sizes = collect_control_rows(count_by(entries, ["codebook"]), "codebooks")
    small_codebooks = {row.codebook: {} for row in sizes if row.n <= MAX_INLINE_CODES}
    for entry in collect_control_rows(
        entries.filter(F.col("codebook").isin(list(small_codebooks))), "codes"
    ):
        small_codebooks[entry.codebook][entry.raw_code] = entry.label_text
    return small_codebooks, {row.codebook for row in sizes} - set(small_codebooks)


def _report_conflicts(entries: DataFrame, output_dir: str | None) -> None:
    conflicts = entries.filter(F.col("n_labels") > 1).drop("label_text")
    conflicts_to_log = conflicts.orderBy("codebook", "raw_code").take(
        _MAX_LOGGED_CONFLICTS
    )
    for row in conflicts_to_log:
        log.warning(
            "%s: code %r rejected for %d labels",
            row.codebook,
            row.raw_code,
            row.n_labels,
        )
    if conflicts_to_log or output_dir:
        output_dir = output_dir or make_temp_path(
            entries.sparkSession, "rejected-codes"
        )
        conflicts.write.parquet(output_dir)
        log.warning("all rejected codes are listed in %s", output_dir)
