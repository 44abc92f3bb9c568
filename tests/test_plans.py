"""Tests for the query plan properties that the library relies on at scale."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from locusrank.analysis.loci import aggregate_locus_links
from locusrank.graph.messages import Graph
from locusrank.graph.neighbourhoods import get_strongest_neighbours
from locusrank.jobs.studies import study_winners
from locusrank.learning import calibration
from locusrank.operators.network import build_network
from locusrank.plans import groups, scratch
from locusrank.plans.joins import lookup, with_group_aggregates
from locusrank.plans.products import multiply_out
from locusrank.sources.deliveries import parse_link_lines
from locusrank.sources.versioned import VersionedTable
from locusrank.workspace import Workspace
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    final_plan,
    make_df,
    settings,
)


@pytest.fixture(scope="module")
def grouped():
    rng = random.Random(0)
    return {
        key: sorted(rng.sample(range(1000), size))
        for key, size in {None: 90, "hot": 200, "a": 1, "b": 4}.items()
    }


@pytest.fixture(scope="module")
def rows(spark, grouped):
    pairs = [(key, value) for key, values in grouped.items() for value in values]
    return make_df(spark, "key string, value int", pairs).repartition(5)


def test_running_sum(rows, grouped, either_plan):
    expected = [
        (key, *pair)
        for key, values in grouped.items()
        for pair in zip(values, accumulate(values))
    ]
    assert_same_rows(
        groups.with_running_aggregates(rows, ["key"], ["value"], total=col("value")),
        expected,
    )


def test_running_minimum_over_all_rows(rows, grouped, either_plan):
    values = grouped["hot"][::-1]
    running_min = groups.with_running_aggregates(
        rows.filter("key = 'hot'"), [], [desc("value")], "min", lowest=col("value") % 97
    )
    assert_same_rows(
        running_min.drop("key"),
        zip(values, accumulate((value % 97 for value in values), min)),
    )


def test_concatenates_and_collects_group_items(rows, grouped, either_plan):
    duplicated = rows.union(rows).withColumn("value", col("value").cast("string"))
    expected = [
        (key, ", ".join(sorted(map(str, values * 2))), 2 * len(values))
        for key, values in grouped.items()
    ]
    assert_same_rows(
        groups.concat_group_items(duplicated, ["key"], ["value"]), expected
    )
    assert_same_rows(groups.collect_items(rows, ["key"], "value"), grouped.items())


def test_weighted_quantiles(rows, grouped, either_plan):
    quantiles = groups.compute_weighted_quantiles(
        rows.withColumn("rows", col("value") % 3 + 1), ["key"], low=0.25, high=0.9
    )
    repeated = {
        key: np.repeat(values, [value % 3 + 1 for value in values])
        for key, values in grouped.items()
    }
    assert_same_rows(
        quantiles,
        [
            (key, *np.quantile(values, [0.25, 0.9]).tolist())
            for key, values in repeated.items()
        ],
    )


def test_oversized_group_is_split_into_slices(spark, rows):
    with settings(spark, LARGE_DATA_SETTINGS):
        sizes = (
            groups.in_slices(rows, ["key"], ["value"])
            .filter("key = 'hot'")
            .groupBy(groups.SLICE)
            .count()
            .collect()
        )
    assert max(size for _, size in sizes) < 25


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    left = make_df(
        spark,
        "k string, a int",
        [*((None, i) for i in range(300)), ("few", 0), ("left", 0)],
    )
    right = make_df(
        spark,
        "k string, b int",
        [*((None, i) for i in range(200)), ("few", 1), ("few", 2)],
    )
    with settings(spark, {groups.MAX_GROUP_ROWS: "100"}):
        joined = (
            multiply_out(left, right, "k")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len(joined) == len({row[:3] for row in joined}) == 300 * 200 + 2
    assert max(Counter(row.task for row in joined).values()) < 6000


def test_locus_links_and_study_winners_use_tiled_join_for_hot_gene(spark):
    locus_genes = make_df(
        spark,
        "loci bigint, gene string, wins boolean",
        [(i, "XY"[i % 2], True) for i in range(60)],
    )
    network = [("X", "Y", 900), *(("X", f"G{i}", 900) for i in range(40))]
    network = make_df(spark, "gene string, neighbour string, strength int", network)
    scored = [
        {"loci": 1, "gene": "X", "training_score": 1.0, "source": f"study {i}"}
        for i in range(30)
    ]
    with settings(spark, {groups.MAX_GROUP_ROWS: "50"}):
        locus_links = aggregate_locus_links(locus_genes, network)
        winners = study_winners(make_df(spark, "scored_genes", scored), network)
        assert (
            "REPARTITION_BY_NUM" in final_plan(locus_links)
            and locus_links.count() == 30 * 30
        )
        assert_same_rows(
            winners.select("gene", "secondary_ppi_count"), [("X", 41)] * 30
        )


def test_calibration_pools_bounded_slices(spark, monkeypatch):
    slice_sizes = []
    original_pool = calibration._pool_each_slice

    def pool_and_record_sizes(points):
        slice_sizes.extend(
            row["count"] for row in points.groupBy("slice").count().collect()
        )
        return original_pool(points)

    monkeypatch.setattr(calibration, "_pool_each_slice", pool_and_record_sizes)
    scored = make_df(
        spark,
        "scored_genes",
        [(1, f"G{i}", float(i >= 700), i / 1000) for i in range(1000)],
    )
    with settings(spark, {groups.MAX_GROUP_ROWS: "100"}):
        assert all(
            row.calibrated == (row.rf_score >= 0.7)
            for row in calibration.calibrate(scored).collect()
        )
    assert max(slice_sizes) <= 100


def test_lookup_join_is_null_safe(spark):
    left = make_df(spark, "k int, a int", [(None, 1), (0, 2)])
    right = make_df(spark, "k int, b int", [(None, 3)])
    assert_same_rows(lookup(left, right, "k", "left"), [(None, 1, 3), (0, 2, None)])


def test_group_aggregate_join_splits_skewed_partition(spark):
    skew_join_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "40",
    }
    skewed = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS value"
    )
    with settings(spark, {**LARGE_DATA_SETTINGS, **skew_join_settings}):
        assert "skew=true" in final_plan(
            with_group_aggregates(skewed, ["key"], size=count("*"))
        )


def test_links_are_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, data_root
):
    data = Workspace(spark, data_root / "sf0.001")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(build_network(data.species_links, data.mapping))
    (scan,) = [line for line in plan.splitlines() if "protein_links" in line]
    assert (
        "GreaterThanOrEqual(experiments,150)" in scan
        and "StringStartsWith(protein1,9606.)" in scan
    )
    assert "textmining" not in scan


def test_selection_plan_has_no_window_cross_join_or_python_udf(spark, data_root):
    data = Workspace(spark, data_root / "sf0.001")
    with settings(spark, LARGE_DATA_SETTINGS):
        plans = "".join(
            map(
                final_plan,
                [data.contenders(), data.listed_counts, data.listed_decisions()],
            )
        )
    for forbidden_operator in (
        "Window",
        "Cartesian",
        "Broadcast",
        "Python",
        "SinglePartition",
    ):
        assert forbidden_operator not in plans


def test_large_table_is_not_shuffled_when_joined_to_headers_or_small_upserts(
    spark, tmp_path
):
    lines = spark.range(50_000).selectExpr(
        "id % 3 AS file_id", "id AS line_no", "sha2(string(id), 256) AS line"
    )
    table = VersionedTable(spark, str(tmp_path), ["line_no"])
    table.create(lines)
    for line_no in (1, 2):
        table.upsert(lines.filter(col("line_no") == line_no))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        for df in (parse_link_lines(table.read(0)), table.read()):
            plan = final_plan(df)
            assert "Exchange" not in plan[: plan.index("FileScan")]


def test_top_neighbours_limit_is_applied_before_shuffle(spark, data_root):
    assert "10, Partial" in final_plan(
        get_strongest_neighbours(Workspace(spark, data_root / "sf0.001").network)
    )


def test_graph_distributes_hub_edges_and_shuffles_only_node_values(spark):
    hub_edges = [("hub", f"g{i}") for i in range(400)]
    network = make_df(
        spark,
        "gene string, neighbour string",
        hub_edges + [pair[::-1] for pair in hub_edges],
    )
    with settings(spark, LARGE_DATA_SETTINGS), Graph(network) as graph:
        messages = graph.send(graph.nodes.select("id", "degree"))
        partition_sizes = messages.groupBy(spark_partition_id()).count().collect()
        plan = final_plan(messages)
    assert max(size for _, size in partition_sizes) < 300
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_scratch_tables_remain_in_checkpoint_dir_until_released(spark):
    with scratch.temporary_tables():
        table = scratch.materialize(spark.range(3))
        table_dir = Path(urlparse(table.inputFiles()[0]).path).parent
        assert table_dir.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR))
        scratch.release(spark.read.parquet(str(table_dir)))
        assert table.count() == 3
    assert not table_dir.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
