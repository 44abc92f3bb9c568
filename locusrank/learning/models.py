"""Models for known-gene classification, score imputation and link support prediction."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
)

from locusrank.analysis.scorers import compute_roc_auc, best_scores
from locusrank.functions.evidence import qualifies, unordered_pair
from locusrank.functions.values import finite_or_null
from locusrank.learning.folds import (
    FOLDS,
    assign_fold,
    predict_probability,
    predict_value,
)
from locusrank.operators.network import drop_self_links
from locusrank.operators.proximity import known_genes
from locusrank.plans.joins import flag_members, lookup_counts
from locusrank.plans.scratch import materialize
from locusrank.plans.spreading import aggregate_small_groups
from locusrank.rules import INTENDED, Rules
from locusrank.sources.schemas import LINK_SCORES, SCORERS

logger = logging.getLogger(__name__)


def classify_genes(
    scored: DataFrame, network: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Predict each scored gene's out-of-fold ``probability`` of being a known gene from its scores and neighbours.

    Known neighbours are counted per fold. Each model excludes the held-out fold's count, including for its training
    rows, so that fold's labels cannot leak through the network features.
    """
    pairs = flag_members(
        drop_self_links(network),
        known_genes(scored, rules).toDF("neighbour"),
        "to_known",
    )
    by_fold = [
        count_if(col("to_known") & (assign_fold("neighbour") == fold)).alias(
            f"known_{fold}"
        )
        for fold in FOLDS
    ]
    counts = pairs.groupBy("gene").agg(count("*").alias("degree"), *by_fold)
    genes = materialize(
        lookup_counts(best_scores(scored, rules), counts, ["gene"]).withColumn(
            "fold", assign_fold("gene")
        )
    )

    def build_features(held_out: int) -> list[Column]:
        known_count = sum(col(f"known_{fold}") for fold in FOLDS if fold != held_out)
        network_features = [
            log1p("degree"),
            log1p(known_count),
            known_count / (col("degree") + 1),
        ]
        return [*_build_score_features(SCORERS), *network_features]

    return genes.select(
        "gene",
        "known",
        "fold",
        predict_probability(genes, "known", build_features).alias("probability"),
    )


def impute_scores(scored: DataFrame) -> DataFrame:
    """Return each gene's out-of-fold ``predicted_score`` from the other scorers; ``imputed`` flags missing scores."""
    genes = materialize(best_scores(scored).withColumn("fold", assign_fold("gene")))
    other_scorers = SCORERS[1:]
    features = [
        *_build_score_features(other_scorers),
        *(col(name).isNull() for name in other_scorers),
    ]
    features += [coalesce(name, lit(0.0)) for name in other_scorers]
    predicted = predict_value(genes, "rf_score", lambda _: features)
    return genes.select(
        "gene",
        "rf_score",
        col("rf_score").isNull().alias("imputed"),
        "fold",
        coalesce(finite_or_null(predicted), lit(0.0)).alias("predicted_score"),
    )


def classify_links(links: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Predict each protein pair's out-of-fold ``probability`` of being ``supported``.

    The features are the channels that ``rules`` ignores. The provider's combined score is excluded because it is
    derived from the channels that define the label.
    """
    ignored = [
        name for name in LINK_SCORES if name not in (*rules.channels, "combined_score")
    ]
    pairs = aggregate_small_groups(
        links.select(*unordered_pair(), qualifies(rules).alias("supported"), *ignored),
        ["protein_a", "protein_b"],
        bool_or("supported").alias("supported"),
        *(coalesce(F.max(name), lit(0)).alias(name) for name in ignored),
    )
    pairs = materialize(pairs.withColumn("fold", assign_fold("protein_a", "protein_b")))
    probability = predict_probability(
        pairs, "supported", lambda _: [col(name) for name in ignored]
    )
    return pairs.select(
        "protein_a", "protein_b", "supported", "fold", probability.alias("probability")
    )


def held_out_auc(predictions: DataFrame, label: str) -> float | None:
    """Log and return the ROC AUC of the out-of-fold probabilities, or ``None`` if either class is absent."""
    _, positives, negatives, auc = compute_roc_auc(
        predictions, label, ["probability"]
    ).first()
    logger.info(
        "held-out AUC for %s: %s (%d positive, %d negative)",
        label,
        auc,
        positives,
        negatives,
    )
    return auc


def _build_score_features(scorers: Sequence[str]) -> list[Column]:
    """Return the scores, with nulls filled by the mean of the gene's other scores, plus an all-missing indicator."""
    non_null_count = sum(col(name).isNotNull().cast("int") for name in scorers)
    mean = sum(coalesce(name, lit(0.0)) for name in scorers) / greatest(
        non_null_count, lit(1)
    )
    return [*(coalesce(name, mean) for name in scorers), non_null_count == 0]
