"""Strict parsers for text in files and feed pages. Invalid input yields null and never raises.

Spark's casts are lenient: they accept ``2025`` as a timestamp and ``1d`` or ``Infinity`` as a
number. Each parser therefore validates the format first and relies on the cast only for calendar
and range checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    lit,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    timestamp_add,
    when,
)

from gridweek.functions.clock import add_hours, start_of_day
from gridweek.functions.columns import ColumnOrName, as_column

_NUMBER = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
# Without an exponent, a number this short cannot overflow.
_PLAIN_NUMBER = r"^[\d.]{1,30}+\z"
_CSV_STAMP = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_STAMP = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ISO_STAMP_LENGTH = len("2025-01-05T23:00:00")
_UTC_OFFSET = r"^[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
_CSV_FIELD = r'( *"[^"]*+(?:""[^"]*+)*+" *|[^,]*+),'


def parse_finite_double(text: ColumnOrName) -> Column:
    """Parse a decimal number as a finite double. Values without a sign, padding or exponent take a fast path."""
    text = as_column(text)
    number = text.try_cast("double")
    is_finite_number = text.rlike(_NUMBER) & (F.abs(number) < float("inf"))
    return when(text.rlike(_PLAIN_NUMBER) | is_finite_number, number)


def parse_unsigned_int(text: ColumnOrName) -> Column:
    """Parse an unsigned integer that fits in an ``int``."""
    text = as_column(text)
    return when(text.rlike(r"^\+?\d+\z"), text.try_cast("int"))


def parse_csv_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted exactly like ``2025-01-05 23:00:00``."""
    text = as_column(text)
    return when(text.rlike(_CSV_STAMP), text.try_cast("timestamp_ntz"))


def parse_utc_offset_minutes(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp's signed UTC offset in minutes: 0 for ``Z`` or no offset, null if unrecognized."""
    suffix = substr(as_column(text), lit(_ISO_STAMP_LENGTH + 1))
    minutes = suffix.substr(2, 2).try_cast("int") * 60 + suffix.substr(5, 2).try_cast(
        "int"
    )
    sign = when(suffix.startswith("-"), -1).otherwise(1)
    return when(suffix.isin("+00:00", "Z", ""), 0).when(
        suffix.rlike(_UTC_OFFSET), sign * minutes
    )


def parse_feed_timestamp(text: ColumnOrName, to_utc: bool = False) -> Column:
    """The zone-free time of an ISO stamp such as ``2025-01-28T01:00:00+01:00``.

    Feeds are requested in UTC, so by default the offset is dropped (01:00). With ``to_utc`` it is
    subtracted instead (00:00).
    """
    text = as_column(text)
    local_time = when(
        text.rlike(_ISO_STAMP),
        text.substr(1, _ISO_STAMP_LENGTH).try_cast("timestamp_ntz"),
    )
    return (
        timestamp_add("MINUTE", -parse_utc_offset_minutes(text), local_time)
        if to_utc
        else local_time
    )


def parse_hour_ending(day: ColumnOrName, closing_hour: ColumnOrName) -> Column:
    """Parse a ``YYYYMMDD`` string and an hour-ending string (1 to 24) into the start timestamp of that hour."""
    day = as_column(day)
    hour = parse_unsigned_int(closing_hour)
    iso_date = concat_ws("-", day.substr(1, 4), day.substr(5, 2), day.substr(7, 2))
    is_valid = day.rlike(r"^\d{8}\z") & hour.between(1, 24)
    return when(is_valid, add_hours(start_of_day(iso_date.try_cast("date")), hour - 1))


def tenths_to_degrees(text: ColumnOrName) -> Column:
    """Convert tenths of a degree to degrees. Dividing gives exactly 0.3 for 3; multiplying by 0.1 does not."""
    return parse_finite_double(text) / 10


def split_text_lines(text: ColumnOrName) -> Column:
    """Split text into lines, stripping the byte-order mark (BOM) and line terminators."""
    text = as_column(text)
    without_bom = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    return split(replace(without_bom, lit("\r\n"), lit("\n")), "\n")


def split_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. Only lines containing a quote use the slower regex."""
    line = as_column(line)
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes, if any."""
    field = as_column(field)
    return when(
        field.contains('"'), regexp_replace(field, r'^ *"(.*)" *\z', "$1")
    ).otherwise(field)


def find_header_index(names: ColumnOrName, name: str) -> Column:
    """Return the zero-based index of ``name`` in the header array, or null if absent."""
    return nullifzero(array_position(names, name)).cast("int") - 1
