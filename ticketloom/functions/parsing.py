"""Parse numbers, currency amounts and timestamps from export cells. Invalid input yields null and never raises."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    nullif,
    regexp_replace,
    replace,
    to_date,
    trim,
    trunc,
    when,
    year,
)

# A cast alone would also accept "12d", "0x1p3", "nan" and timestamps with a time zone.
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?\z"
US_TIMESTAMP_PATTERN = r"\A(\d\d)/(\d\d)/((?!0000)\d{4})( \d\d:\d\d|)\z"


def parse_number(cell: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, normalising negative zero to zero."""
    value = when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double") + 0.0)
    # Unlike a condition on the value, ``nullif`` evaluates the cell only once.
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def parse_money(cell: Column) -> Column:
    """Parse a currency amount after stripping dollar signs and commas."""
    return parse_number(replace(replace(cell, lit("$")), lit(",")))


def parse_count(cell: Column) -> Column:
    """Parse a number as a 32-bit integer, truncating toward zero. Overflow yields null."""
    return parse_number(cell).try_cast("int")


def parse_time(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` (space or ``T`` separator) or ``MM/dd/yyyy[ HH:mm]`` as ``timestamp_ntz``."""
    text = trim(cell)
    iso_text = when(text.rlike(ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(US_TIMESTAMP_PATTERN),
        regexp_replace(text, US_TIMESTAMP_PATTERN, "$3-$1-$2$4"),
    )
    return iso_text.try_cast("timestamp_ntz")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month for a ``timestamp_ntz``, regardless of the session time zone."""
    return trunc(to_date(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )
