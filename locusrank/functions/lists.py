"""Column expressions for neighbour lists stored as gene symbols separated by a comma and a space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    lit,
    replace,
    split,
    transform,
    trim,
)

SEPARATOR = ", "
MISSING = "NA"


def is_symbol(text: Column) -> Column:
    """Return true unless the text is null, empty or the missing-value marker. Never null."""
    return text.isNotNull() & ~text.isin("", MISSING)


def split_items(text: Column) -> Column:
    """Split on the exact separator, so ``A,B`` remains a single item."""
    return split(text, SEPARATOR)


def split_and_trim_items(text: Column) -> Column:
    """Split on every comma and trim spaces from each item."""
    return transform(split(text, ","), lambda item: trim(item))


def strip_missing_marker(text: Column) -> Column:
    """Remove every ``NA,``. This also affects symbols ending in NA: ``XNA, B`` becomes ``X B``."""
    return replace(text, lit(f"{MISSING},"), lit(""))


def concat_lists(first: Column, second: Column) -> Column:
    """Concatenate two lists with a comma and no space, replacing a null list with the missing-value marker."""
    return concat_ws(",", coalesce(first, lit(MISSING)), coalesce(second, lit(MISSING)))


def deduplicate_items(text: Column) -> Column:
    """Deduplicate a list split on the exact separator, keeping the first occurrence of each item."""
    return array_join(array_distinct(split_items(text)), SEPARATOR)
