"""Strict parsing of delimited text.

``from_csv`` requires one schema for all rows and accepts malformed quoting, while casts accept padding,
signs and exponents. Neither suits delivered files, which vary in layout and must be rejected when malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a quoted field (inner quotes doubled) or an unquoted one. Possessive to avoid backtracking on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_LINE_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def signed_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as BIGINT. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_unsigned_integer(text: Column) -> Column:
    """Parse ASCII digits as BIGINT. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_unsigned_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as DOUBLE. Return null on invalid input."""
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
