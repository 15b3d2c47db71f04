"""Run the streaming jobs over a data directory's tables until all available data is processed.

Each job writes to a new temporary directory or database table and returns its stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.decoding import decode_rows
from tallyhouse.sinks.database import session_database
from tallyhouse.sources.tables import RAW, REVISIONS
from tallyhouse.sources.tree import read_dataset_or_empty
from tallyhouse.streaming import corrections, curation, figures
from tallyhouse.workspace import make_temp_path, make_temp_name
