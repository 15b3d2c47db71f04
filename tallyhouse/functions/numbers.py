"""Parse numbers from manually entered text. Invalid input returns null, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.shapes import constant_array, sum_of
from tallyhouse.spec import Bands

_DECIMAL_PATTERN = r"\A\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*\z"
_FRACTION_ONLY_PATTERN = r"\A\s*[+-]?\.[0-9]*\s*\z"
_WEIGHT_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]{1,9})?\z"


def lenient_int(text: Column) -> Column:
    """Parse the integer part of a plain decimal: ``" 34 "``, ``034`` and ``34.7`` all return 34."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(_DECIMAL_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def band_index(number: Column, bands: Bands) -> Column:
    """Return the 0-based index of the band containing ``number``, or null for null input."""
    return sum_of((number >= edge).cast("long") for edge in bands.edges)


def band(number: Column, bands: Bands) -> Column:
    """Return the label of the band containing ``number``, or null for null input."""
    return F.get(constant_array(bands.labels), band_index(number, bands))


def sampling_weight(text: Column) -> Column:
    """Parse a positive decimal with at most nine digits on each side of the decimal point."""
    weight = text.try_cast("double")
    return F.when(text.rlike(_WEIGHT_PATTERN), F.when(weight > 0, weight))
