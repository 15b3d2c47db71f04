"""Reporting periods and calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.shapes import all_of
from tallyhouse.questionnaire import HOUSEHOLD
from tallyhouse.spec import Spec

SOURCE_PATH = "source_path"

_MICROS_PER_DAY = 86_400_000_000


def extract_path_number(path: Column, pattern: str) -> Column:
    """Extract the integer captured by the first match of ``pattern`` in ``path``, or null."""
    return F.nullif(F.regexp_extract(path, pattern, 1), F.lit("")).try_cast("int")


def has_period(spec: Spec = HOUSEHOLD) -> Column:
    """Check whether the row's source path contains every component of the period."""
    return all_of(
        F.col(SOURCE_PATH).rlike(pattern) for pattern in spec.period_patterns.values()
    )


def is_calendar_month() -> Column:
    """Check that the month is 1-12. Paths are not range-checked, so values like 13 can occur."""
    return F.col("mes").between(1, 12)


def month_number() -> Column:
    """Convert the row's period to a month index that is consecutive across year boundaries."""
    return F.col("ano").cast("long") * 12 + F.col("mes") - 1


def period_of(month_index: Column) -> list[Column]:
    """Convert a :func:`month_number` back to ``ano`` and ``mes`` columns."""
    return [
        F.floor(month_index / 12).cast("int").alias("ano"),
        (F.pmod(month_index, F.lit(12)) + 1).cast("int").alias("mes"),
    ]


def utc_date(timestamp: Column) -> Column:
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
