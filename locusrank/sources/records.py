"""Parallel reader for multiline CSV files, whose quoted fields may contain line breaks.

Spark reads such a file in a single task, because a line break does not necessarily end a record. Quotes come in
pairs, however, so a line break is inside a field if and only if an odd number of quotes precede it. A first pass
counts quotes per file block. The cumulative count over preceding blocks then determines each block's record boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from locusrank.functions.delimited import strip_line
from locusrank.plans.joins import broadcast_if_small, lookup
from locusrank.plans.scratch import materialize_with_metrics

_BLOCK = ("file", "block")
_BLOCK_BYTES = 512


class MalformedFileError(ValueError):
    """Raised when a text file has a mismatched header or an unclosed quote."""


def read_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read each ``record`` after the ``header`` as one string, preserving its line breaks and skipping blank records.

    Only blocks that contain part of a multiline record are shuffled. A mismatched header or an unclosed quote raises
    an error naming the file before any records are assembled.
    """
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        line.alias("line"),
        (quote_count % 2).alias("toggles"),
    )
    multiline_blocks, block_count = _find_multiline_blocks(lines, header)
    records = lines.select("line")
    if block_count:
        records = (
            lookup(lines, multiline_blocks, _BLOCK, "anti")
            .select("line")
            .union(_merge_multiline_records(lookup(lines, multiline_blocks, _BLOCK)))
        )
    record = col("record")
    records = records.select(rtrim("line", lit("\r")).alias("record"))
    return records.filter((record != "") & ~_is_header(record, header))


def _find_multiline_blocks(lines: DataFrame, header: str) -> tuple[DataFrame, int]:
    """Return the blocks that contain a quoted line break, and their count.

    The ``before`` column counts the lines in the file's preceding blocks that open or close a quote.
    """
    first_line = min_by(
        "line", when((col("block") == 0) & ~col("line").isin("", "\r"), col("place"))
    )
    blocks = lines.groupBy(*_BLOCK).agg(
        F.sum("toggles").alias("own"), strip_line(first_line).alias("first_line")
    )
    file_window = Window.partitionBy("file")
    error = when(
        ~_is_header(col("first_line"), header) & col("first_line").isNotNull(),
        " has another header",
    )
    error = error.when(
        F.sum("own").over(file_window) % 2 == 1, " has a quote that is never closed"
    )
    preceding_toggles = F.sum("own").over(file_window.orderBy("block")) - col("own")
    blocks = blocks.select(
        *_BLOCK,
        "own",
        preceding_toggles.alias("before"),
        concat("file", error).alias("fault")
    )

    is_multiline = (col("own") > 0) | (col("before") % 2 == 1)
    blocks, metrics = materialize_with_metrics(
        blocks, broken=count_if(is_multiline), fault=F.min("fault")
    )
    if metrics["fault"]:
        raise MalformedFileError(metrics["fault"])
    multiline_blocks = blocks.filter(is_multiline).select(*_BLOCK, "before")
    return (
        broadcast_if_small(multiline_blocks, _BLOCK_BYTES * metrics["broken"]),
        metrics["broken"],
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. In a file, each successive pair of lines with odd quote counts delimits one record."""
    cumulative_toggles = col("before") + F.sum("toggles").over(
        Window.partitionBy(*_BLOCK).orderBy("place")
    )
    is_multiline = (cumulative_toggles % 2 == 1) | (col("toggles") == 1)
    record_key = when(is_multiline, array(ceil(cumulative_toggles / 2))).otherwise(
        array("block", "place")
    )
    sorted_lines = sort_array(collect_list(struct("block", "place", "line")))["line"]
    records = lines.withColumn("record", record_key).groupBy("file", "record")
    return records.agg(array_join(sorted_lines, "\n").alias("line")).select("line")


def _is_header(record: Column, header: str) -> Column:
    """Check whether ``record`` matches ``header``, ignoring case and quotes."""
    normalized_header = header.replace('"', "").lower()
    return (octet_length(record) <= 4 * len(normalized_header)) & (
        lower(replace(record, lit('"'))) == normalized_header
    )
