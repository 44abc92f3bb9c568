"""Tests for quality rules and secret scanning. All passwords, keys and tokens in this file are fake."""

import random
import time
from string import ascii_letters, digits, hexdigits

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    assert_true,
    col,
    inline,
    lit,
    sequence,
    transform,
)

from locusrank.llm import queries
from locusrank.llm.quality_rules import (
    RuleEstimate,
    apply_rules,
    estimate_rules,
    standard_rules,
    compute_text_metrics,
)
from locusrank.llm.sampling import SAMPLED_FILES, bounded_sample
from locusrank.llm.secret_scan import BASE_KINDS, max_window_entropy, scan_secrets
from locusrank.plans.scratch import materialize
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows, final_plan

RANDOM_TOKEN = "q7ZxP2mK9vLw4RtY8bNc3HsD"
BASE_64 = ascii_letters + digits + "+/"


def test_text_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(9)
    parts = ["a", "b", "c#", "😀", " ", " ", " ", "\n", "\t"]
    rows = [
        *make_edge_case_rows(),
        *((100 + i, "".join(rng.choices(parts, k=i))) for i in range(300)),
    ]
    metrics_df = documents(spark, rows).select(
        "doc_id", *compute_text_metrics().values()
    )
    assert_same_rows(
        metrics_df, [(doc_id, *plain.measures(text)) for doc_id, text in rows]
    )


def test_each_standard_rule_rejects_violating_text(spark):
    valid_text = generate_text(random.Random(10), 200)
    texts = {
        None: valid_text,
        "too_short": " ".join(valid_text.split()[:49]),
        "repetitive": f"{valid_text} {valid_text}",
        "odd_word_length": valid_text.replace("a", "a" * 30),
        "symbol_heavy": valid_text.replace(" ", "# "),
        "repeated_lines": valid_text + "\nnext" * 10,
        "shouting": valid_text.upper(),
        "few_letters": " ".join(
            f"{word} {i}" for i, word in enumerate(valid_text.split())
        ),
        "trailing_off": valid_text.replace("a ", "a... "),
    }
    rules = standard_rules()
    rows = [
        (i, text, None, rule)
        for i, (rule, text) in enumerate([*texts.items(), ("too_short", None)])
    ]
    result = apply_rules(
        documents(spark, rows), rules, [RuleEstimate(name, 0, 1) for name in rules]
    )
    assert_same_rows(
        result.select("failed_rule", "kept"), [(row[3], row[3] is None) for row in rows]
    )
    assert_same_rows(
        apply_rules(documents(spark, rows), rules).filter("kept").select("doc_id"),
        [(0,)],
    )


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    slow_expr = F.size(
        array_distinct(
            transform(sequence(col("id"), lit(20_000)), lambda x: x.cast("string"))
        )
    )
    rules = {
        "never": col("id") < 0,
        "slow": (slow_expr > 0) & (col("id") < 150),
        "fast": col("id") >= 100,
    }
    estimates = estimate_rules(spark.range(200), rules)
    assert [estimate[:2] for estimate in estimates] == [
        ("fast", 0.5),
        ("slow", 0.75),
        ("never", 0),
    ]


def test_precomputed_metric_rules_are_estimated_cheaper_than_regex_rules(
    spark, data_root
):
    metrics = compute_text_metrics()
    sample = queries.read_table(
        spark, str(data_root / "sf0.01"), "documents"
    ).withColumns(metrics)
    rules = standard_rules({name: col(name) for name in metrics})
    for ordered_rules in (rules, dict(reversed(rules.items()))):
        cost = {
            estimate.rule: estimate.seconds
            for estimate in estimate_rules(sample, ordered_rules)
        }
        max_metric_cost = max(
            cost[name]
            for name in ("too_short", "repetitive", "odd_word_length", "symbol_heavy")
        )
        assert 3 * max_metric_cost < min(
            cost[name] for name in ("shouting", "few_letters", "trailing_off")
        )


def test_bounded_sample_limits_files_read(spark):
    materialized_df = materialize(spark.range(0, 4000, 1, 20))
    sampled_ids = [
        row.id for row in bounded_sample(materialized_df.select("id"), 400).collect()
    ]
    assert (
        300 < len(sampled_ids) <= 400
        and len({value // 200 for value in sampled_ids}) == SAMPLED_FILES
    )
    assert 300 < bounded_sample(materialized_df.distinct(), 400).count() <= 400


def test_rule_evaluation_short_circuits_for_rejected_rows(spark):
    rules = {"zero": col("id") == 0, "fragile": assert_true(col("id") > 0).isNotNull()}
    result = apply_rules(
        spark.range(3), rules, [RuleEstimate(name, 0, 1) for name in rules]
    )
    assert_same_rows(result, [(0, "zero", False), (1, None, True), (2, None, True)])


def test_rules_agree_with_quality_labels(spark, data_root):
    ground_truth = {
        row["doc_id"]: row["quality"]
        for row in read_rows(data_root / "sf0.01", "labels")
    }
    rows = (
        queries.rule_verdicts(spark, str(data_root / "sf0.01"))
        .filter("NOT base_failed")
        .collect()
    )
    label_matches = [
        row.kept == ground_truth[row.doc_id]
        for row in rows
        if row.doc_id in ground_truth
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_base_secrets_match_reference_patterns(spark):
    rng = random.Random(11)
    parts = [
        *"token PassWD api_key ſecret secret = AKIA A1B2C3D 0a1b2c3d 😀".split(),
        ": ",
        '"',
        " ",
        "\n",
    ]
    rows = [
        *make_edge_case_rows(),
        (98, "token=secret: 0a1b2c3d0a1b2c3d"),
        (99, "0123456789abcdef " * 20_000),
    ]
    rows += [(100 + i, "".join(rng.choices(parts, k=60))) for i in range(400)]
    detected = (
        scan_secrets(documents(spark, rows)).select("doc_id", "secrets").collect()
    )
    base_spans = [
        (doc_id, [tuple(span) for span in spans if span.kind in BASE_KINDS])
        for doc_id, spans in detected
    ]
    assert_same_rows(
        base_spans, [(doc_id, plain.find_base_secrets(text)) for doc_id, text in rows]
    )


def test_max_window_entropy_matches_brute_force(spark):
    rng = random.Random(12)
    texts = [
        "".join(rng.choices("abcdef"[: 1 + size % 6], k=size)) for size in range(8, 80)
    ]
    for text, actual in (
        documents(spark, enumerate(texts))
        .select("text", max_window_entropy(col("text"), 8))
        .collect()
    ):
        assert actual == pytest.approx(
            max(plain.entropy(text[i : i + 8]) for i in range(len(text) - 7)), abs=1e-9
        )


def test_secret_scan_matches_brute_force_and_detects_most_injected_tokens(spark):
    rng = random.Random(21)
    secret_texts = [
        f"use {''.join(rng.choices(BASE_64, k=size))} here"
        for size in (20, 24, 32, 40)
        for _ in range(200)
    ]
    # Only the window covering this entire token meets the entropy threshold, at any offset in a long candidate.
    borderline_token = "q7ZxP2mKzzzz9vLwwRt4"
    texts = [
        *secret_texts,
        *(
            "z" * offset + borderline_token + "z" * (150 - offset)
            for offset in range(151)
        ),
    ]
    texts += [
        "".join(rng.choices(rng.sample(BASE_64, 4 + i % 14) + [" "], k=300))
        for i in range(200)
    ]
    texts += [
        "".join(rng.choices(hexdigits[: 6 + i % 17] + "g", k=150)) for i in range(200)
    ]
    scanned = scan_secrets(documents(spark, enumerate(texts)))
    detected = {row.text: list(map(tuple, row.secrets)) for row in scanned.collect()}
    assert detected == {text: plain.find_all_secrets(text) for text in texts}
    assert sum(bool(detected[text]) for text in secret_texts) > 0.94 * len(secret_texts)
    assert all(detected[text] for text in texts if borderline_token in text)


def test_megabyte_random_string_is_detected_quickly_as_one_secret(spark):
    blob = "".join(
        random.Random(22).choices(BASE_64.replace("x", "").replace("X", ""), k=1 << 20)
    )

    def time_scan(secret: str) -> float:
        scanned = scan_secrets(
            materialize(documents(spark, [(1, f"image {secret}")], clashing=False))
        )
        start_time = time.perf_counter()
        assert_same_rows(
            scanned.select(inline("secrets")), [("entropy_base64", 6, 6 + len(secret))]
        )
        return time.perf_counter() - start_time

    # Use a short secret as the baseline for query planning and job startup overhead.
    assert (
        min(time_scan(blob) for _ in range(3))
        - min(time_scan(RANDOM_TOKEN) for _ in range(2))
        < 2
    )


def test_entropy_scan_flags_random_strings_unless_allowlisted_or_already_matched(spark):
    cases = {
        f"😀 bearer {RANDOM_TOKEN}.": [("entropy_base64", 9, 33)],
        "z" * 40 + RANDOM_TOKEN: [("entropy_base64", 0, 64)],
        "id 9F3A7C1E5B9D2F7A4C3E6B1D": [("entropy_hex", 3, 27)],
        f"token = {RANDOM_TOKEN}": [("assign", 0, 32)],
        "9f3a7c1e5b9d2f7a4c3e6b1d": [("hex", 0, 24)],
        f"EXAMPLE{RANDOM_TOKEN}": [],
        "7c9e6a1f-0b25-4d38-9a6c-e07fb1d92a53": [],
        "TheQuickBrownFoxJumpsOverLazyDogs /usr/share/quick-brown/fox_v12/jumping a1A1a1A1a1A1a1A1a1A1a1A1": [],
    }
    docs = documents(spark, enumerate(cases))
    assert {
        row.text: list(map(tuple, row.secrets)) for row in scan_secrets(docs).collect()
    } == cases
    assert scan_secrets(docs, allow_list=[]).filter("size(secrets) = 0").isEmpty()


@pytest.mark.parametrize("query", [queries.rule_verdicts, queries.secret_spans])
def test_scans_use_no_python_udf_or_shuffle(spark, data_root, query):
    plan = final_plan(query(spark, str(data_root / "sf0.001")))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
