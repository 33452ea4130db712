"""Expressions for parsing timestamps, numbers and CSV fields, and formatting values for display."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    trim,
    when,
)

from barloom.functions.numeric import ColumnOrName

NOT_AVAILABLE = "n/a"

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?)?\z"
)
_DECIMAL_PATTERN = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO date with an optional time as `timestamp_ntz`, ignoring any UTC offset.

    Other input returns null, because guessing day-first or month-first can silently misdate bars.
    """
    trimmed = trim(text)
    return when(
        trimmed.rlike(_ISO_TIMESTAMP_PATTERN),
        substring(trimmed, 1, 19).try_cast("timestamp_ntz"),
    )


def parse_formatted_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp that exactly matches a pattern such as `dd/MM/yyyy`; null if invalid.

    `yyyy`, `MM` and `dd` are required; `HH`, `mm` and `ss` are optional. Other text is literal.
    """
    tokens = re.split("(yyyy|MM|dd|HH|mm|ss)", pattern)
    group_refs = {
        field: f"${index}" for index, field in enumerate(tokens[1::2], start=1)
    }
    if not {"yyyy", "MM", "dd"} <= set(group_refs):
        raise ValueError(f"a date format needs yyyy, MM and dd, unlike {pattern!r}")
    regex_parts = (
        rf"(\d{{{len(token)}}})" if i % 2 else re.escape(token)
        for i, token in enumerate(tokens)
    )
    regex = rf"^{''.join(regex_parts)}\z"
    trimmed = trim(text)
    iso_replacement = "{yyyy}-{MM}-{dd} {HH}:{mm}:{ss}".format_map(
        {"HH": "00", "mm": "00", "ss": "00"} | group_refs
    )
    return when(
        trimmed.rlike(regex),
        regexp_replace(trimmed, regex, iso_replacement).try_cast("timestamp_ntz"),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent; null if invalid."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes, preserving the quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CSV_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled inner quotes."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def format_decimal(
    value: Column, decimals: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a number to fixed decimal places, rounding half away from zero; `n/a` for null.

    Rounding to nine places first keeps floating-point summation error from affecting ties.
    """
    rounded = F.round(value.try_cast("decimal(38,9)"), decimals).cast("string")
    overflow_fallback = when(value.isNotNull(), format_string(f"%.{decimals}f", value))
    return format_text(
        concat(lit(prefix), coalesce(rounded, overflow_fallback), lit(suffix))
    )


def format_text(value: Column) -> Column:
    """Cast a value to a string, using `n/a` for null."""
    return coalesce(value.cast("string"), lit(NOT_AVAILABLE))
