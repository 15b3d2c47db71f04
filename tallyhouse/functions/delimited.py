"""Parse delimited lines where the delimiter may differ from row to row.

``from_csv`` requires a fixed delimiter and schema and does not expose the field count. These
expressions parse files with different delimiters in one scan and preserve each line's field count.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = '(?:[^"]++|"")*+'

# Let a task hold the first lines of this many files before falling back to sort-based aggregation.
FIRST_LINE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "10000"
}


def delimiter_pattern(delimiter: str) -> str:
    """Return a regex that matches ``delimiter`` literally."""
    return re.escape(delimiter)


def is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t")) == ""


def first_line(line: Column, line_number: Column) -> Column:
    """Return an aggregate that selects the line with the lowest non-null ``line_number``.

    With ``min_by`` alone, Spark would sort every row, including its text. Adding an object
    aggregate, here a set of at most two values, makes it use hash aggregation instead.
    """
    return F.when(
        F.array_max(F.collect_set(line_number.isNotNull())), F.min_by(line, line_number)
    )


def split_fields(line: Column, delimiter: Column, pattern: Column) -> Column:
    """Split ``line`` into untrimmed fields; ``pattern`` comes from :func:`delimiter_pattern`.

    Enclosing double quotes are removed, and delimiters inside them are preserved. Nearly all
    lines have no quotes and use a plain split.
    """
    field_end = r"(?:%1$s|\z)"
    opening_quote = f'(?:"(?={_QUOTED_TEXT}"{field_end}))?+'
    field_regex = f'(?s)%1$s{opening_quote}((?<="){_QUOTED_TEXT}|.*?(?={field_end}))'
    fields = F.regexp_extract_all(
        F.concat(delimiter, line), F.format_string(field_regex, pattern)
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, pattern))
