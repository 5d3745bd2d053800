"""Strict parsing of text fields. Spark's built-in casts also accept 'NaN', '1d' and tabs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits as a signed 64-bit integer, or null if invalid. Allows space padding."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a finite double, or return null if invalid.

    A sign, decimal point, exponent and space padding are all optional.
    """
    value = field.try_cast("double")
    return F.when(field.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def split_fields(line_col: str, separator: str) -> Column:
    """Split a line on ``separator``, keeping empty fields.

    The separator is first replaced with a newline, which cannot occur within a line. Splitting on
    a single character avoids compiling a regex per row.
    """
    return F.split(F.replace(line_col, F.lit(separator), F.lit("\n")), "\n")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(line.rlike(_CSV_RECORD_PATTERN), fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_csv_fields``."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
