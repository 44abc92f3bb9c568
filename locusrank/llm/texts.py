"""Column expressions for text processing. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return split(null_to_empty(text), "\n", -1)


def strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. All-ASCII text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In lambdas and branches Spark would recompute it per use."""
    return transform(array(value), lambda bound: body(bound))[0]
