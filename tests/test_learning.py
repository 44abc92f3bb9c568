"""Tests that the models avoid label leakage and handle insufficient training data."""

import random

import numpy as np
from pyspark.sql.functions import col, greatest, least, lit, pmod, when, xxhash64

from locusrank.learning import calibration, embeddings, models
from locusrank.learning.folds import assign_fold
from locusrank.plans.scratch import materialize
from locusrank.workspace import Workspace
from tests import brute_force
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, make_df, settings


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root):
    data = Workspace(spark, data_root / "sf0.001")
    relabelled = when(assign_fold("gene") == 0, 1.0).otherwise(col("training_score"))
    before, after = (
        models.classify_genes(scored, data.listed_network)
        for scored in (
            data.scored,
            data.scored.withColumn("training_score", relabelled),
        )
    )
    held_out = [
        result.filter("fold = 0").select("gene", "probability").collect()
        for result in (before, after)
    ]
    assert_same_rows(*held_out, tolerance=1e-6)
    _, labels, _, probabilities = zip(*before.collect())
    assert np.isclose(
        models.held_out_auc(before, "known"), brute_force.auc(probabilities, labels)
    )


def test_imputes_zero_when_other_folds_have_no_scores(spark):
    rows = [(1, "A", None, 0.8), *((1, f"G{i}") for i in range(20))]
    predictions = models.impute_scores(make_df(spark, "scored_genes", rows)).collect()
    scored_fold = next(row.fold for row in predictions if row.gene == "A")
    assert all(
        row.predicted_score == (0.0 if row.fold == scored_fold else 0.8)
        for row in predictions
    )


def test_predicts_zero_probability_when_all_labels_are_negative(spark):
    links = make_df(spark, "protein_links", [("a", f"b{i}", i) for i in range(30)])
    assert_same_rows(
        models.classify_links(links).select("supported", "probability").distinct(),
        [(False, 0.0)],
    )


def test_partitioned_calibration_matches_reference_isotonic_regression(spark):
    rng = random.Random(0)
    scores = [i / 400 for i in range(400)]
    labels = [int(rng.random() < score and score < 0.9) for score in scores]
    scored = make_df(
        spark,
        "scored_genes",
        [(1, str(score), label, score) for score, label in zip(scores, labels)],
    )
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "40"}):
        curve = calibration.calibrate(scored).select("rf_score", "calibrated")
        assert_same_rows(curve, zip(scores, brute_force.isotonic([1] * 400, labels)))


def test_embeddings_predict_held_out_links(spark, data_root):
    network = Workspace(spark, data_root / "sf0.01").network
    is_held_out = (
        pmod(
            xxhash64(least("gene", "neighbour"), greatest("gene", "neighbour")), lit(10)
        )
        == 0
    )
    embedding_rows = embeddings.embed_genes(
        materialize(network.filter(~is_held_out))
    ).collect()
    vectors = {row.gene: np.array(row.embedding) for row in embedding_rows}

    held_out_edges = network.filter(
        is_held_out & (col("gene") < col("neighbour"))
    ).collect()
    edge_scores = [
        vectors[a] @ vectors[b]
        for a, b, _ in held_out_edges
        if a in vectors and b in vectors
    ]
    rng, genes = random.Random(0), sorted(vectors)
    random_scores = [
        vectors[rng.choice(genes)] @ vectors[rng.choice(genes)] for _ in range(5000)
    ]
    assert (
        brute_force.auc(
            edge_scores + random_scores,
            [True] * len(edge_scores) + [False] * len(random_scores),
        )
        > 0.7
    )
