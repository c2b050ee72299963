"""Strict conversions between raw strings and typed values.

Spark's casts accept padding, ``NaN``, ``1d`` and partial dates. These parsers return null for all of them, so callers
can distinguish a malformed value (non-empty input, null result) from a missing one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"

# The limits on digits and exponent keep the number finite.
_DECIMAL_PATTERN = (
    r"\A[+-]?(?:\d{1,200}+(?:\.\d*+)?|\.\d++)(?:[eE](?:-\d++|\+?\d\d?))?\z"
)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a date (yyyy-MM-dd), integer (12.0 becomes 12), finite double or non-empty string; null if invalid."""
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return F.when(
            text.rlike(_INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(data_type),
        )
    if isinstance(data_type, DoubleType):
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    return empty_as_null(text)


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd string as a date; return null for anything else."""
    iso_text = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substr(text, F.lit(7))
    )
    return parse_field(iso_text, DateType())


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def format_plain_number(number: Column) -> Column:
    """Format a double with all its digits and no scientific notation: 12000000.5 instead of 1.20000005E7."""
    casts_to_scientific = (F.abs(number) >= 1e7) | (F.abs(number) < 1e-3)
    fixed_point = F.call_function("format_number", number, F.lit("0.0" + "#" * 39))
    return F.when(casts_to_scientific, fixed_point).otherwise(number.cast("string"))
