"""Column expressions for parsing delimited text whose layout varies between files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    trim,
    when,
)

from locusrank.functions.lists import is_symbol
from locusrank.functions.values import finite_or_null

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def strip_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    return regexp_replace(line, "\\A\ufeff|\r\\z", "")


def split_quoted_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields, preserving quotes. Parsing stops at an unterminated quote."""
    field_pattern = f'"(?:[^"]++|"")*+"[^{delimiter}]*+|(?!")[^{delimiter}]*+'
    return regexp_extract_all(
        concat(line, lit(delimiter)), lit(f"\\G({field_pattern}){delimiter}"), 1
    )


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes, unescape doubled quotes and trim spaces."""
    unescaped = regexp_replace(substr(field, lit(2)), '"("?)', "$1")
    return trim(when(field.startswith('"'), unescaped).otherwise(field))


def null_if_missing(field: Column) -> Column:
    """Replace empty and ``NA`` values with null."""
    return when(is_symbol(field), field)


def to_integer(field: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus as ``int`` or ``bigint``. Return null if invalid or out of range."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def to_number(field: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double. Return null if invalid or non-finite."""
    return when(field.rlike(_DECIMAL_PATTERN), finite_or_null(field.try_cast("double")))
