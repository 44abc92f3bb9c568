"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

Bloom filters of once-seen and twice-seen hashes rule out unique lines without shuffling them. Only duplicate candidates
are shuffled, as SHA-256 digests, to compute exact document counts and select the first occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from locusrank.llm.bloom import find_duplicate_candidates
from locusrank.llm.texts import (
    let,
    split_lines,
    lower_ascii,
    null_to_empty,
    strip_whitespace,
)
from locusrank.plans.joins import broadcast_if_small, fits_broadcast, lookup
from locusrank.plans.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    temporary_tables,
)
from locusrank.plans.sieve import BloomFilter

_ROW_BYTES = 96


def deduplicate_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    with_counts: bool = False,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove lines that are duplicated across documents from ``text``.

    The deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. A line is dropped if
    its key has at least ``min_length`` code points and appears in at least ``min_documents`` documents (minimum 2).
    ``keep_first`` keeps the first occurrence in the document with the smallest ``doc_id``. ``with_counts`` adds or
    overwrites ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is treated as one empty line and returned as an empty string. Rows with the same id and text
    count as one document, null is treated as a regular id, and empty input gives empty output. Other columns pass
    through regardless of their names. Time and memory for a very long text are linear in its line count.
    ``filter_bytes`` caps the size of each Bloom filter; it affects the number of filtering passes, never the result.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    with temporary_tables() as keep:
        lines, line_count = materialize_with_count(
            _explode_and_hash_lines(docs, min_length)
        )
        candidates = find_duplicate_candidates(
            lines, xxhash64("key"), line_count, filter_bytes
        )
        lines_to_drop, metrics = materialize_with_metrics(
            _find_lines_to_drop(candidates, min_documents, keep_first)
            .groupBy("document")
            .agg(collect_set("line").alias("lines")),
            size=coalesce(F.sum(_ROW_BYTES + 4 * size("lines")), lit(0)),
        )
        keep(lines_to_drop)
    if fits_broadcast(docs.sparkSession, metrics["size"]):
        return _drop_lines(docs, broadcast(lines_to_drop), with_counts)
    # Pre-filter so that the join only shuffles documents that may have lines to drop.
    doc_id_filter = BloomFilter(lines_to_drop.select("document.doc_id"))
    unaffected_docs = _drop_lines(
        doc_id_filter.stopped(docs, "doc_id"), lines_to_drop.limit(0), with_counts
    )
    return _drop_lines(
        doc_id_filter.passed(docs, "doc_id"), lines_to_drop, with_counts
    ).union(unaffected_docs)


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    duplicate_keys, key_count = materialize_with_count(
        candidates.groupBy("key")
        .agg(
            count_distinct("document").alias("documents"),
            F.min(struct("document", "line")).alias("first"),
        )
        .filter(col("documents") >= min_documents)
    )
    duplicate_lines = lookup(
        candidates,
        broadcast_if_small(duplicate_keys, 2 * _ROW_BYTES * key_count),
        "key",
    )
    return (
        duplicate_lines.filter(struct("document", "line") != col("first"))
        if keep_first
        else duplicate_lines
    )


def _document_key() -> Column:
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def _explode_and_hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(_document_key().alias("document"), "text")
    lines = lines.select(
        "document", posexplode(split_lines("text")).alias("line", "content")
    )
    lines = lines.withColumn("content", strip_whitespace(col("content"))).filter(
        length("content") >= min_length
    )
    return lines.select(
        "document", "line", unhex(sha2(lower_ascii(col("content")), 256)).alias("key")
    )


def _drop_lines(
    docs: DataFrame, lines_to_drop: DataFrame, with_counts: bool
) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), lines_to_drop["lines"]
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    is_unaffected = lines_to_drop["lines"].isNull()
    updates = {
        "text": when(is_unaffected, null_to_empty("text")).otherwise(
            let(split_lines("text"), join_remaining_lines)
        )
    }
    if with_counts:
        updates["n_lines"] = size(split_lines("text")).cast("long")
        updates["n_dropped"] = (
            when(is_unaffected, 0).otherwise(size(lines_to_drop["lines"])).cast("long")
        )
    joined = docs.join(
        lines_to_drop, _document_key() == lines_to_drop["document"], "left"
    )
    return joined.withColumns(updates).drop(
        lines_to_drop["document"], lines_to_drop["lines"]
    )
