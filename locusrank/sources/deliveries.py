"""Parsers for raw text files with per-file headers, delimiters and column order, where any line may be malformed.

The input is a DataFrame of ``file_id``, ``line_no`` and ``line``. Headers are aggregated to one row per file and
joined back to the lines, so even a single large file is parsed in parallel. The headers are materialized first:
if they are small enough for Spark to broadcast, the lines are parsed without a shuffle.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    get,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from locusrank.functions.delimited import (
    null_if_missing,
    split_quoted_fields,
    strip_line,
    to_integer,
    to_number,
    unquote,
)
from locusrank.plans.joins import join_group_columns
from locusrank.plans.scratch import materialize
from locusrank.rules import CHANNELS
from locusrank.sources import files, readers, schemas

STATUS_OK = "ok"
LINE_COLUMNS = ("file_id", "line_no", "status", "rejected_text")

# Required headers of a scored file, keyed by output column name.
_SCORED_HEADINGS = {"loci": "loci", "gene": "Gene", "training_score": "Training_Score"}
_SCORE_INDEX = 3


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a Parquet table or a directory of text files, whose paths become ``file_id``."""
    files.require_data(spark, path)
    if files.is_parquet(spark, path):
        return readers.read_table(spark, path, schemas.LINES)
    # A task reads a block's lines in order, so their ids are consecutive.
    lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("file_id", "block").agg(
        F.max("id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = blocks.select(
        "file_id", "block", (last_line_no - col("last_id")).alias("shift")
    )
    lines_with_offsets = join_group_columns(
        lines, materialize(offsets), ["file_id", "block"]
    )
    return lines_with_offsets.select(
        "file_id", (col("id") + col("shift")).alias("line_no"), "line"
    )


def parse_link_lines(
    lines: DataFrame, channels: tuple[str, ...] = CHANNELS
) -> DataFrame:
    """Parse each non-empty data line into a row with a ``status`` and, if valid, the link's columns.

    The first two fields are the protein IDs; scores are matched by header. Fields are not unquoted or trimmed.
    """
    delimiter = col("delimiter")
    layouts = _extract_headers(lines).withColumn(
        "delimiter", _detect_delimiter("\t", ",", otherwise=" ")
    )
    headers = split("header", delimiter)
    layouts = layouts.withColumns(
        {
            "width": size(headers),
            "at": _find_column_indexes(headers, {c: c for c in channels}),
        }
    )
    data_lines = _get_data_lines(lines, layouts).withColumn(
        "fields", split("text", delimiter)
    )

    indexes = {
        "protein1": 0,
        "protein2": 1,
        **{name: col("at")[name] for name in channels},
    }
    data_lines = data_lines.withColumns(
        {name: null_if_missing(get("fields", index)) for name, index in indexes.items()}
    )
    status = _layout_status(
        _any(col("at")[name] < 0 for name in channels), size("fields") != col("width")
    )
    status = status.when(
        col("protein1").isNull() | col("protein2").isNull(), "missing_id"
    )
    return _with_status(
        data_lines,
        status,
        {name: schemas.LINKS[name] for name in indexes},
        strict=channels,
    )


def parse_scored_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a row with a ``status`` and, if valid, the candidate's columns.

    The fourth field is the score regardless of its header, and fields may be quoted. Annotations are matched by
    header, case-insensitively. Unrecognized fields and unparseable numeric annotations are preserved in
    ``extra_columns`` as name/value pairs.
    """
    data_lines = _get_data_lines(lines, _infer_scored_layouts(lines)).withColumn(
        "raw_fields", _split_scored_fields(col("text"))
    )
    data_lines = data_lines.withColumn("fields", transform("raw_fields", unquote))

    def get_field(index: Column | int) -> Column:
        return null_if_missing(get("fields", index))

    def make_entry(name: Column, value: Column) -> Column:
        return struct(name.alias("name"), value.alias("value"))

    raw_values = {name: get_field(col("at")[name]) for name in _SCORED_HEADINGS}
    raw_values["rf_score"] = get_field(_SCORE_INDEX)
    raw_values.update(
        {name: get_field(col("annotation_at")[name]) for name in schemas.ANNOTATIONS}
    )
    unparsed = [
        make_entry(
            lit(name), when(to_number(raw_values[name]).isNull(), raw_values[name])
        )
        for name, data_type in schemas.ANNOTATIONS.items()
        if data_type == "double"
    ]
    extras = concat(
        transform("extras", lambda x: make_entry(x["name"], get_field(x["index"]))),
        array(*unparsed),
    )
    data_lines = data_lines.withColumns(
        {
            **raw_values,
            "extra_columns": F.filter(extras, lambda x: x["value"].isNotNull()),
        }
    )

    has_missing_column = _any(col("at")[name] < 0 for name in _SCORED_HEADINGS) | (
        col("width") <= _SCORE_INDEX
    )
    has_unclosed_quote = length(array_join("raw_fields", ",")) != length("text")
    status = _layout_status(
        has_missing_column, has_unclosed_quote | (size("fields") != col("width"))
    )
    schema = {**schemas.SCORED_GENES, "extra_columns": "array"}
    return _with_status(
        data_lines, status, schema, strict=("loci", "training_score", "rf_score")
    )


def get_valid_records(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    """Return the valid rows as a typed table, dropping any ``LINE_COLUMNS`` not listed in ``keep_columns``."""
    return parsed.filter(col("status") == STATUS_OK).drop(
        *(name for name in LINE_COLUMNS if name not in keep_columns)
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, raw text and rejection reason."""
    return parsed.filter(col("status") != STATUS_OK).select(
        "file_id",
        "line_no",
        col("rejected_text").alias("line"),
        col("status").alias("reason"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        strip_line(min_by("line", "line_no")).alias("header"),
    )


def _infer_scored_layouts(lines: DataFrame) -> DataFrame:
    """Infer each scored file's delimiter, column count and indexes of required, annotation and extra columns."""
    layouts = _extract_headers(lines).withColumn(
        "delimiter", _detect_delimiter("\t", otherwise=",")
    )
    layouts = layouts.withColumn(
        "headings", transform(_split_scored_fields(col("header")), unquote)
    )
    lowercase_headers = transform("headings", lambda header: lower(header))
    indexed_headers = transform(
        lowercase_headers,
        lambda name, index: struct(name.alias("name"), index.alias("index")),
    )
    layouts = layouts.withColumns(
        {
            "width": size("headings"),
            "at": _find_column_indexes(col("headings"), _SCORED_HEADINGS),
            "annotation_at": _find_column_indexes(
                lowercase_headers, {name: name for name in schemas.ANNOTATIONS}
            ),
        }
    )
    used_indexes = array(lit(_SCORE_INDEX), "at.*", "annotation_at.*")
    extras = F.filter(indexed_headers, lambda x: ~array_contains("used", x["index"]))
    return (
        layouts.withColumn("used", used_indexes)
        .withColumn("extras", sort_array(extras))
        .drop("headings", "used")
    )


def _detect_delimiter(*delimiters: str, otherwise: str) -> Column:
    return coalesce(
        *(when(col("header").contains(sep), sep) for sep in delimiters), lit(otherwise)
    )


def _find_column_indexes(
    headers: Column, expected_headers: Mapping[str, str]
) -> Column:
    """Return a struct with the index of each expected header's first occurrence, or -1 if it is missing."""
    return struct(
        *(
            (array_position(headers, header) - 1).cast("int").alias(name)
            for name, header in expected_headers.items()
        )
    )


def _get_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    non_empty = lines.filter(~col("line").isin("", "\r", "\ufeff", "\ufeff\r"))
    data_lines = join_group_columns(non_empty, materialize(layouts), "file_id").filter(
        ~col("line_no").eqNullSafe(col("header_no"))
    )
    return data_lines.withColumn("text", strip_line(col("line")))


def _split_scored_fields(text: Column) -> Column:
    return when(col("delimiter") == "\t", split_quoted_fields(text, "\t")).otherwise(
        split_quoted_fields(text, ",")
    )


def _layout_status(has_missing_column: Column, is_malformed: Column) -> Column:
    return (
        when(has_missing_column, "missing_column")
        .when(col("text") == col("header"), "repeated_header")
        .when(is_malformed, "bad_shape")
    )


def _with_status(
    data_lines: DataFrame, status: Column, schema: schemas.Schema, strict: Sequence[str]
) -> DataFrame:
    """Cast numbers and finalize the status. An invalid number is null, or rejects the line in a ``strict`` column."""
    numeric_columns = {
        name: (
            to_number(col(name))
            if data_type == "double"
            else to_integer(col(name), data_type)
        )
        for name, data_type in schema.items()
        if data_type in ("int", "bigint", "double")
    }
    values = {
        name: col(f"{name}_number" if name in numeric_columns else name)
        for name in schema
    }
    has_invalid_number = _any(
        col(name).isNotNull() & values[name].isNull() for name in strict
    )
    is_valid = col("status") == STATUS_OK
    return (
        data_lines.withColumns(
            {f"{name}_number": number for name, number in numeric_columns.items()}
        )
        .withColumn(
            "status", status.when(has_invalid_number, "bad_number").otherwise(STATUS_OK)
        )
        .select(
            "file_id",
            "line_no",
            "status",
            when(~is_valid, col("line")).alias("rejected_text"),
            *(when(is_valid, value).alias(name) for name, value in values.items()),
        )
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
