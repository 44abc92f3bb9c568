"""Heuristic quality rules, applied as a short-circuit cascade using only DataFrame operations.

A document is rejected by the first rule it fails, and later rules are not evaluated for it. The cascade is cheapest
when rules are ordered by rejection rate per unit cost, so both are estimated on a sample first. Rule order affects
only the runtime and which rule is reported, never whether a document is kept.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_repeat,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    reflect,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from locusrank.llm.sampling import bounded_sample
from locusrank.llm.texts import (
    let,
    split_lines,
    null_to_empty,
    strip_whitespace,
    split_words,
)
from locusrank.plans.scratch import materialize, release

SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 1000
_TRIALS_PER_ROW = 3
# Lower bound on a rule's estimated cost in seconds per row, roughly the overhead of reading the clock.
_MIN_SECONDS = 1e-6


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and cost in seconds per row, measured on a sample."""

    rule: str
    rejected: float
    seconds: float


def compute_text_metrics(text_col: str = "text") -> dict[str, Column]:
    """Return the metric expressions used by the standard rules. All are 0 for null or empty text.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: number of characters matching ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs at least twice in the text.
    """
    words = split_words(text_col)
    lines = F.filter(split_lines(text_col), lambda line: strip_whitespace(line) != "")
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(null_to_empty(text_col), lit(SYMBOLS)),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def standard_rules(
    metrics: Mapping[str, Column] | None = None, text_col: str = "text"
) -> dict[str, Column]:
    """Return predicates that flag non-prose text, keyed by rule name. Most follow Rae et al. (2021).

    Pass ``metrics`` to reuse precomputed columns from :func:`compute_text_metrics`. Otherwise each rule computes the
    metrics it needs, and only for documents that reach it in the cascade.
    """
    metrics = metrics or compute_text_metrics(text_col)
    n_words = metrics["n_words"]

    def percent_of_words(pattern: str) -> Column:
        return try_divide(
            100 * regexp_count(null_to_empty(text_col), lit(pattern)).cast("long"),
            n_words,
        )

    return {
        "too_short": n_words < 50,
        "repetitive": 100 * metrics["n_repeat_words"] > 50 * n_words,
        "odd_word_length": ~try_divide(metrics["word_chars"], n_words).between(3, 10),
        "symbol_heavy": 10 * metrics["n_symbols"] > n_words,
        "repeated_lines": 100 * metrics["n_dup_lines"]
        > 30 * size(split_lines(text_col)).cast("long"),
        "shouting": percent_of_words(r"[A-Z]{2}\S*") > 50,
        "few_letters": percent_of_words(r"\s[^\s\p{L}]++(?!\S)") > 20,
        "trailing_off": percent_of_words(r"\.\.\.|…") > 10,
    }


def estimate_rules(
    sample_df: DataFrame, rules: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Profile each rule on a sample and sort by rejections per second, descending. The sort is stable.

    Rules are timed inside the task, one after another on each row, so job overhead and cold starts do not bias any
    single rule. Each timing is the minimum of several trials, which filters out pauses.

    Take the sample before adding expensive columns, or Spark will compute them for every row before sampling.
    """
    sample_df = materialize(sample_df)
    trials = (
        array(rule.eqNullSafe(True).cast("long"), _time_condition_ns(rule))
        for rule in rules.values()
    )
    trials = sample_df.select(
        _time_condition_ns(lit(False)).alias("idle"), array(*trials).alias("trials")
    )
    rule_trials = [col("trials")[i] for i in range(len(rules))]
    rates, costs = trials.agg(
        array(*(avg(trial[0]) for trial in rule_trials)),
        array(*(avg(trial[1] - col("idle")) / 1e9 for trial in rule_trials)),
    ).first()
    release(sample_df)
    estimates = map(
        RuleEstimate,
        rules,
        (rate or 0 for rate in rates),
        (max(c or 0, _MIN_SECONDS) for c in costs),
    )
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejected / estimate.seconds, estimate.seconds),
    )


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Column],
    order: Sequence[RuleEstimate] | None = None,
) -> DataFrame:
    """Add ``failed_rule``, the first rule a row fails, and ``kept``, true if it passes every rule.

    ``order`` is the output of :func:`estimate_rules`, computed on ``SAMPLE_ROWS`` rows by default. A rule that
    evaluates to null does not reject the row. The standard rules reject null or empty text as too short. Rows are
    evaluated independently, so duplicates are preserved and empty input gives empty output. Existing columns with the
    same names are overwritten. Long texts are not truncated: memory grows with the word count, and runtime is dominated
    by the sort.
    """
    order = order or estimate_rules(bounded_sample(docs, SAMPLE_ROWS), rules)
    cascade = (when(rules[estimate.rule], estimate.rule) for estimate in order)
    evaluated_df = docs.withColumn(
        "failed_rule", coalesce(*cascade, lit(None).cast("string"))
    )
    return evaluated_df.withColumn("kept", col("failed_rule").isNull())


def _time_condition_ns(condition: Column) -> Column:
    """Return the minimum time to evaluate ``condition`` over several trials, in nanoseconds.

    Relies on Spark evaluating array elements left to right and skipping subexpression elimination inside lambdas.
    """

    def now_ns() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def run_trial(_: Column) -> Column:
        return let(
            array(now_ns(), condition.cast("long"), now_ns()),
            lambda readings: readings[2] - readings[0],
        )

    return array_min(transform(array_repeat(lit(0), _TRIALS_PER_ROW), run_trial))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated trigram. Sorting (trigram, position) pairs makes duplicates adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))

    def build_trigram(_: Column, pos: Column) -> Column:
        trigram = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(trigram.alias("run"), pos.alias("place"))

    def get_repeated_positions(left: Column, right: Column) -> Column:
        positions = (
            trigram["place"] + offset
            for trigram in (left, right)
            for offset in range(3)
        )
        return when(left["run"] == right["run"], array(*positions))

    def count_distinct_positions(trigrams: Column) -> Column:
        positions = zip_with(
            trigrams, F.slice(trigrams, 2, n_trigrams), get_repeated_positions
        )
        return size(array_distinct(flatten(array_compact(positions))))

    return let(
        sort_array(transform(F.slice(words, 1, n_trigrams), build_trigram)),
        count_distinct_positions,
    )
