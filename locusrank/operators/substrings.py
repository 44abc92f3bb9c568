"""Join-based substring matching that counts occurrences of a large set of words in each text.

A single regex of all the words would have to be sent to every task, and would try each word at each position.
Instead, the texts are split into short segments, the substrings of the distinct segments are joined to the words,
and the segment counts are summed per text. Neither dataset needs to fit in memory.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from locusrank.functions.lists import SEPARATOR
from locusrank.plans.joins import broadcast_if_small, fits_broadcast, lookup
from locusrank.plans.scratch import materialize_with_size
from locusrank.plans.sieve import BloomFilter


def count_occurrences(
    texts: DataFrame, key_col: str, text_col: str, words: DataFrame
) -> DataFrame:
    """Count word ``occurrences`` per ``key_col``, omitting texts with no matches. ``words`` must have one column.

    Matches are non-overlapping and found from left to right. At each position the shortest matching word, which
    is also the first in sort order, is counted once, and the scan resumes after it.
    """
    words, word_bytes = materialize_with_size(
        words.toDF("word").filter(col("word") != "")
    )
    lengths, pre_comma_chars = _profile_words(words)
    segments = texts.select(
        key_col,
        explode(split(text_col, _build_safe_split_pattern(pre_comma_chars))).alias(
            "piece"
        ),
    )

    substrings = (
        segments.select("piece")
        .distinct()
        .withColumn("size", explode(lit(lengths).cast("array<int>")))
        .filter(col("size") <= length("piece"))
        .withColumn(
            "start", explode(sequence(lit(1), length("piece") - col("size") + 1))
        )
        .withColumn("word", substr("piece", "start", "size"))
    )
    # Each segment has dozens of substrings and few match a word, so prune them before any shuffle.
    if not fits_broadcast(texts.sparkSession, word_bytes):
        substrings = BloomFilter(words).passed(substrings, "word")
    words = broadcast_if_small(words, word_bytes)
    matches = sort_array(collect_list(struct("start", "size")))
    segment_counts = (
        lookup(substrings, words, "word", "semi")
        .groupBy("piece")
        .agg(_count_non_overlapping(matches).alias("found"))
    )
    return (
        lookup(segments, segment_counts, "piece")
        .groupBy(key_col)
        .agg(F.sum("found").alias("occurrences"))
    )


def get_separator_spanning_chars(words: DataFrame) -> str:
    """Return the characters after which a word match could extend into a separator. Almost always empty."""
    pattern = lit(rf"(?s)(.)(?={SEPARATOR}|,\z)")
    chars = words.toDF("word").select(explode(regexp_extract_all("word", pattern, 1)))
    return "".join(sorted(chars.agg(collect_set("col")).first()[0]))


def _profile_words(words: DataFrame) -> tuple[list[int], list[str]]:
    """Return the distinct word lengths and the distinct characters that precede a comma in any word."""
    pre_comma_char = explode_outer(regexp_extract_all("word", lit("(?s)(.)(?=,)"), 1))
    profiles = words.select(
        length("word").alias("size"), pre_comma_char.alias("character")
    )
    lengths, chars = profiles.agg(collect_set("size"), collect_set("character")).first()
    return sorted(lengths), sorted(chars)


def _build_safe_split_pattern(pre_comma_chars: list[str]) -> str:
    """Build a regex that splits before a comma only where no word match can span the split."""
    escaped_chars = re.escape("".join(pre_comma_chars))
    return f"(?=,)(?<![{escaped_chars}])" if escaped_chars else "(?=,)"


def _count_non_overlapping(matches: Column) -> Column:
    """Greedily count the non-overlapping matches in a sorted array."""

    def make_state(count: Column, next_start: Column) -> Column:
        return struct(count.alias("taken"), next_start.alias("free_from"))

    def update_state(acc: Column, match: Column) -> Column:
        next_state = make_state(acc["taken"] + 1, match["start"] + match["size"])
        return when(match["start"] >= acc["free_from"], next_state).otherwise(acc)

    return aggregate(matches, make_state(lit(0), lit(1)), update_state)["taken"]
