"""Tests that block-partitioned embeddings match a reference implementation while shuffling few vectors."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from locusrank.graph.messages import Graph
from locusrank.graph.placement import partition_genes
from locusrank.learning.embeddings import embed_genes
from locusrank.plans.groups import MAX_GROUP_ROWS
from locusrank.plans.scratch import materialize
from tests.support import make_df, settings


def stored_network(spark, pairs):
    edges = sorted(
        {(f"G{a}", f"G{b}") for pair in pairs for a, b in (pair, pair[::-1])}
    )
    return materialize(make_df(spark, "gene string, neighbour string", edges))


def make_cliques_with_hub(num_cliques, clique_size):
    """Yield the edges of cliques with shuffled gene IDs, each linked to one random gene and to the hub."""
    rng = random.Random(0)
    genes = rng.sample(range(num_cliques * clique_size), num_cliques * clique_size)
    for start in range(0, len(genes), clique_size):
        members = genes[start : start + clique_size]
        yield from [
            *combinations(members, 2),
            (members[0], rng.choice(genes)),
            (members[1], "hub"),
        ]


def reference_embeddings(network, dimensions, steps, seed):
    hashes = [
        xxhash64("gene", lit(seed), lit(f"x{index}")) for index in range(dimensions)
    ]
    genes, hash_values = zip(
        *network.select("gene", array(*hashes)).distinct().orderBy("gene").collect()
    )
    adjacency = np.zeros((len(genes), len(genes)))
    for gene, neighbour in network.collect():
        adjacency[genes.index(gene), genes.index(neighbour)] = 1
    degrees = adjacency.sum(axis=1)
    vectors = np.sign(hash_values)
    degree_norm = (degrees + degrees.mean())[:, None] ** -0.5
    for _ in range(steps):
        vectors = degree_norm * (
            (np.eye(len(genes)) + adjacency) @ (degree_norm * vectors)
        )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(zip(genes, degrees)), vectors / np.where(norms, norms, 1)


def bytes_moved(spark, action):
    """Run ``action`` and return the total shuffle write, disk spill and output bytes of its Spark jobs."""
    context, tag = spark.sparkContext, "bytes-moved"
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = map(jvm_context.statusStore().lastStageAttempt, tracked_stage_ids)
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )


@pytest.mark.parametrize("options", [(32, 8, 0), (1, 1, 5)])
def test_embeddings_match_reference_implementation(spark, either_plan, options):
    chain = [(i, i + 1) for i in range(200, 215)]
    isolated_edges = [(i, i + 1) for i in range(300, 320, 2)]
    network = stored_network(
        spark,
        [*make_cliques_with_hub(20, 5), *chain, *isolated_edges, (3, 3), (400, 400)],
    )
    rows = embed_genes(network, *options).orderBy("gene").collect()
    expected_nodes, expected_vectors = reference_embeddings(network, *options)
    assert [(row.gene, row.degree) for row in rows] == expected_nodes
    assert np.allclose(
        [row.embedding for row in rows], expected_vectors, rtol=2**-23, atol=1e-13
    )


def test_embedding_io_is_less_than_one_vector_per_gene_per_step(spark):
    network = stored_network(spark, make_cliques_with_hub(2000, 6))
    with settings(spark, {MAX_GROUP_ROWS: "20000"}):
        io_bytes = bytes_moved(spark, lambda: embed_genes(network).collect())
    assert 12_000 * 32 < io_bytes < 12_000 * 8 * 32 * 8


def test_single_clique_is_partitioned_into_balanced_blocks(spark):
    with Graph(stored_network(spark, combinations(range(120), 2))) as graph:
        sizes = dict(partition_genes(graph, 4).groupBy("block").count().collect())
    assert (
        sizes.keys() == {0, 1, 2, 3}
        and sum(sizes.values()) == 120
        and max(sizes.values()) < 50
    )
