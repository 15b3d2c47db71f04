"""SQL validation and escaping for statements that do not support bind parameters."""

from __future__ import annotations

import re

from tallyhouse.errors import ConfigurationError


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a valid unquoted table name, optionally qualified."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}", name, re.ASCII):
        raise ConfigurationError(f"not a plain table name: {name!r}")
    return name


def spark_literal(value: object) -> str:
    """Quote ``value`` as a Spark SQL string, escaping braces to prevent variable substitution."""
    if value is None:
        return "NULL"
    return "'" + re.sub(r"(['\\{])", r"\\\1", str(value)) + "'"
