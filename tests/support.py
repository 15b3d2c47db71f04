"""Helpers for building small test inputs and comparing results."""

from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.plain_sql import load_statements
from tallyhouse.sources.tables import (
    CURATED,
    RAW,
    SCHEMAS,
    create_control_df,
    table_path,
)

JULY_CSV_PATH = "in/ano=2020/mes=07/a.csv"
AUGUST_CSV_PATH = "in/ano=2020/mes=08/a.csv"

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def make_table_df(spark, table_name, rows):
    """Build a DataFrame from dicts using the named table's schema; omitted columns are null."""
    schema = SCHEMAS[table_name]
    return create_control_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_curated_df(spark, rows):
    return make_table_df(
        spark,
        CURATED,
        [{"ano": 2020, "mes": 7, "uf_sigla": "PE", **row} for row in rows],
    )


def make_raw_df(spark, rows):
    """Build a raw DataFrame, defaulting to zero-based row IDs and a single month and state."""
    defaults = {
        "source_path": JULY_CSV_PATH,
        "landed_at": utc_datetime(2020, 8, 1),
        "uf": "26",
    }
    return make_table_df(
        spark, RAW, [{"row_id": i, **defaults, **row} for i, row in enumerate(rows)]
    )


def make_revision_rows(rows):
    """Build revision rows as dicts, with defaults similar to :func:`make_raw_df`."""
    defaults = {
        "source_path": JULY_CSV_PATH,
        "received_at": utc_datetime(2020, 9, 1),
        "uf": "26",
    }
    return [{"revision_id": i, **defaults, **row} for i, row in enumerate(rows)]


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def fetch_sql_rows(data_dir, statement_name):
    """Run one of the package's SQL statements and return its rows as dicts."""
    dtypes, rows = run_sql(data_dir, load_statements()[statement_name])
    return [{column: value for (column, _), value in zip(dtypes, row)} for row in rows]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def evaluate_expression(spark, expression, values):
    """Apply ``expression`` to a string column of ``values`` and return results in input order."""
    df = create_control_df(spark, enumerate(values), "at int, text string").repartition(
        1
    )
    return [
        value for _, value in sorted(df.select("at", expression(df.text)).collect())
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(monkeypatch, module, function_name, call=1):
    """Patch a function to raise :class:`SimulatedCrash` on the given call; others run normally."""
    original = getattr(module, function_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(module, function_name, wrapper)


def write_rows(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_files(root, files):
    for name, text in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return str(root)


def list_data_files(root):
    """Return Parquet file paths relative to ``root``, skipping hidden top-level entries."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*.parquet"))
    return {str(path) for path in paths if not path.parts[0].startswith(("_", "."))}


def collect_row_counts(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return column types and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert ``df`` matches the query's schema and rows, ignoring row order and float rounding."""
    expected_dtypes, expected = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    actual = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    assert len(actual) == len(expected)
    pairs = zip(
        sorted(map(_split_exact_and_float_values, actual)),
        sorted(map(_split_exact_and_float_values, expected)),
    )
    for (actual_exact, actual_floats), (expected_exact, expected_floats) in pairs:
        assert actual_exact == expected_exact
        if actual_floats != expected_floats:
            assert actual_floats == pytest.approx(
                expected_floats, rel=1e-9, abs=1e-12
            ), actual_exact


def _split_exact_and_float_values(row):
    """Split a row into a string for exact comparison and a list of its floating-point values."""
    values = [v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row]
    exact = repr([float if isinstance(value, float) else value for value in values])
    return exact, [value for value in values if isinstance(value, float)]
