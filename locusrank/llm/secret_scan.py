"""Credential detection in text, using only DataFrame operations and no shuffle.

Three regexes match known secret formats. In addition, every long run of characters from one character class is a
candidate. Shannon entropy is computed over a sliding window, updated incrementally from the two counts that change at
each step. A candidate is reported if any window reaches the threshold for its class, unless it matches the allow-list.
"""

import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    exists,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from locusrank.llm.texts import let, null_to_empty


class CharacterClass(NamedTuple):
    """Entropy detection settings for one alphabet.

    A run of ``alphabet`` characters is a secret of this ``kind`` if any ``window`` consecutive characters have an
    entropy of at least ``bits`` per character.
    """

    kind: str
    alphabet: str
    window: int
    bits: float


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"
BASE_KINDS = ("assign", "access", "hex")

# A random 20-character string has about 3.4 bits of entropy per character in hex, and about 4.0 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 20, 3.8),
    CharacterClass("entropy_hex", digits + "abcdefABCDEF", 20, 3.0),
)
# High-entropy false positives: words and identifiers, plain numbers, UUIDs, placeholders, sequential characters,
# and paths or slugs made of words and numbers.
ALLOW_LIST = (
    r"^\D*+$",
    r"^[^A-Za-z]*+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxx",
    r"(?i)abcdefg|0123456|1234567",
    r"^(?=.*[/_-])(?!.*(?:[a-z][A-Z]|\d[A-Za-z]))",
)
_WINDOWS_PER_CHUNK = 64


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in ``text``, in code points, end exclusive.

    Spans for each base kind are the leftmost non-overlapping matches of its pattern and cover the entire match.
    Assignments whose value is too short are dropped. Entropy detection reports entire candidates, except those that
    match an ``allow_list`` pattern or are contained in a secret of an earlier kind. Spans are sorted by start, with
    ties broken by kind in the order of ``BASE_KINDS`` and ``classes``.

    Null or empty text has no secrets. Rows are scanned independently, so duplicates are preserved and empty input gives
    empty output. An existing ``secrets`` column is overwritten. Texts and candidates of any length are scanned in full,
    in linear time.
    """
    text = null_to_empty("text")
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def has_min_length(match: Column) -> Column:
        return length(regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_VALUE_LENGTH

    def build_entropy_rule(
        char_class: CharacterClass,
    ) -> tuple[str, Callable[[Column], Column]]:
        def is_secret(match: Column) -> Column:
            return ~match.rlike(allow_pattern) & has_high_entropy(match, char_class)

        return f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", is_secret

    rules = [
        (ASSIGNMENT, has_min_length),
        (ACCESS_KEY, None),
        (HEX_STRING, None),
        *map(build_entropy_rule, classes),
    ]
    spans = sort_array(
        concat(
            *(_find_match_spans(text, rank, *rule) for rank, rule in enumerate(rules))
        )
    )
    kinds = lit([*BASE_KINDS, *(char_class.kind for char_class in classes)])

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return docs.withColumn(
        "secrets", transform(let(spans, _drop_nested_extra_spans), label_span)
    )


def has_high_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return whether any window of the candidate reaches the entropy threshold of its character class.

    The candidate is split into overlapping chunks so that the cost per step does not depend on position, and the scan
    stops at the first qualifying chunk. Chunks with too few distinct characters to reach the threshold are skipped.
    """

    def meets_threshold(chunk: Column) -> Column:
        has_enough_distinct = (
            size(array_distinct(split(chunk, ""))) >= 2**char_class.bits
        )
        return has_enough_distinct & (
            max_window_entropy(chunk, char_class.window) >= char_class.bits
        )

    pattern = f"(?=(.{{{char_class.window},{_WINDOWS_PER_CHUNK + char_class.window - 1}}})).{{1,{_WINDOWS_PER_CHUNK}}}"
    chunks = array_distinct(regexp_extract_all(candidate, lit(pattern), 1))
    return exists(chunks, meets_threshold)


def max_window_entropy(text: Column, window: int) -> Column:
    """Return the maximum entropy, in bits per character, over all length-``window`` substrings of a short string.

    For character counts ``c``, entropy is ``log2(window) - sum(c * log2(c)) / window``. Sliding the window changes only
    the counts of the incoming and outgoing characters, so the running sum is updated with two terms per step.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    deltas = lit([higher - lower for lower, higher in pairwise(terms)])

    def make_state(total: Column, min_total: Column) -> Column:
        return struct(total.alias("total"), min_total.alias("least"))

    def slide_window(acc: Column, pos: Column) -> Column:
        def compute_net_delta(overlap: Column) -> Column:
            def get_delta(char_pos: Column) -> Column:
                other_chars = replace(overlap, substring(text, char_pos, 1))
                return deltas[length(overlap) - length(other_chars)]

            return get_delta(pos) - when(
                pos > window, get_delta(pos - window)
            ).otherwise(0)

        overlap = substring(
            text, greatest(pos - window + 1, lit(1)), least(pos, lit(window)) - 1
        )
        total = acc["total"] + let(overlap, compute_net_delta)
        return let(
            total,
            lambda current: make_state(
                current, least(acc["least"], when(pos >= window, current))
            ),
        )

    positions = sequence(lit(1), length(text))
    initial = make_state(lit(0.0), lit(None).cast("double"))
    return aggregate(
        positions,
        initial,
        slide_window,
        lambda acc: math.log2(window) - acc["least"] / window,
    )


def _find_match_spans(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column] | None
) -> Column:
    """Return spans of the matches that satisfy ``predicate``. End offsets are prefix sums of gap and match lengths."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern, -1), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )

        def build_span(match: Column, end: Column) -> Column:
            span = struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
            )
            return when(predicate(match), span) if predicate else span

        ends = let(lengths, lambda values: _prefix_scan(values, lambda a, b: a + b))
        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_span))
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), compute_spans)


def _drop_nested_extra_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span["rank"] < len(BASE_KINDS)) | (
                span["end"] > coalesce(get(max_ends, i - 1), lit(0))
            )

        return F.filter(spans, should_keep)

    return let(_prefix_scan(spans["end"], greatest), filter_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array. Stride doubling is O(n log n), whereas appending is O(n^2)."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    return aggregate(sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step)
