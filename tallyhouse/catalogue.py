"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import queries as audits
from tallyhouse.estimation import queries as estimation
from tallyhouse.operators import queries as operators
from tallyhouse.plans import queries as plans
from tallyhouse.reports import queries as reports
from tallyhouse.sinks import queries as sinks
from tallyhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (operators, sinks, plans, audits, reports, estimation, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
