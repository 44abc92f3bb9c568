"""Tests for the prefix trie against a tuple-based reference implementation. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from locusrank.llm import prefix_trie
from locusrank.llm.prefix_trie import PrefixTrie
from locusrank.plans.groups import MAX_GROUP_ROWS
from tests.llm import plain
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, make_df, settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


@pytest.mark.parametrize(
    "shard_size, overrides",
    [(2048, {}), (7, {**LARGE_DATA_SETTINGS, MAX_GROUP_ROWS: "80"})],
)
def test_handles_shared_prefixes_and_duplicates_at_any_shard_size(
    spark, monkeypatch, shard_size, overrides
):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard_size)
    rng = random.Random(19)
    message_pool = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "héllo 😀"),
        ("use", "rhi"),
        ("bot", ""),
    ]
    ids = rng.sample(range(-50, 2000), 450)
    conversations = {
        conv_id: rng.choices(message_pool, [8, 4, 2, 1, 1], k=rng.randrange(7))
        for conv_id in ids
    }
    conversations.update(dict.fromkeys(ids[:150], message_pool[:2]))
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    with settings(spark, overrides):
        turns = make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
        trie = PrefixTrie(turns, make_df(spark, "conv_id bigint", zip(ids)))
        assert_same_rows(trie.nodes().select(*COLUMNS), plain.trie_nodes(conversations))
        depths = (
            trie.ends()
            .join(trie.nodes().select("node", "depth"), "node")
            .select("conv_id", "depth")
        )
        assert_same_rows(
            depths,
            [(conv_id, len(messages)) for conv_id, messages in conversations.items()],
        )


def test_handles_nulls_duplicates_conflicting_columns_and_long_conversations(spark):
    long_text = "é" * 500_000
    rows = [
        (1, 5, "a", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", long_text),
        (2, 1, "a", long_text),
    ]
    rows += [(None, 0, "a", "lost"), *((3, turn, "a", "again") for turn in range(2000))]
    turns = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(["path", "step", "depth", "node"], lit("extra"))
    )
    conversations = {
        1: [("", ""), ("a", long_text)],
        2: [("", ""), ("a", long_text), ("a", long_text)],
        3: [("a", "again")] * 2000,
    }
    assert_same_rows(
        PrefixTrie(turns).nodes().select(*COLUMNS), plain.trie_nodes(conversations)
    )


def test_turn_number_ties_are_broken_by_content(spark):
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 0, "a", "x")],
    )
    assert_same_rows(
        PrefixTrie(turns).nodes().select("depth", "n_convs"), [(0, 2), (1, 2), (2, 2)]
    )


def test_empty_input_produces_no_nodes(spark):
    assert PrefixTrie(make_df(spark, TURNS_SCHEMA, [])).nodes().isEmpty()
