"""Query entry points that run the models on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from locusrank.analysis.sensitivity import compute_imputation_changes
from locusrank.learning import calibration, embeddings, models
from locusrank.workspace import Workspace


def known_gene_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each scored gene's out-of-fold probability of being a disease gene.

    The held-out ROC AUC is logged and stored as ``held_out_auc`` in the column's metadata.
    """
    workspace = Workspace(spark, folder)
    predictions = models.classify_genes(workspace.scored, workspace.listed_network)
    auc = models.held_out_auc(predictions, "known")
    return (
        predictions
        if auc is None
        else predictions.withMetadata("probability", {"held_out_auc": auc})
    )


def impute_missing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every gene's model score from the other three scorers, so that unscored genes can be ranked."""
    return models.impute_scores(Workspace(spark, folder).scored)


def imputed_winner_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the winners added or removed when genes with no model score are ranked by their imputed score."""
    workspace = Workspace(spark, folder)
    imputed_scores = (
        models.impute_scores(workspace.scored)
        .filter("imputed")
        .select("gene", "predicted_score")
    )
    return compute_imputation_changes(
        workspace.candidates(), workspace.listed_counts, imputed_scores
    )


def predict_link_support(spark: SparkSession, folder: str) -> DataFrame:
    """Predict support for each protein pair from the ignored channels, to prioritize dropped links for review."""
    return models.classify_links(Workspace(spark, folder).links)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monotonic calibration curve that maps a model score to the fraction of known genes at that score."""
    return calibration.calibrate(Workspace(spark, folder).scored)


def gene_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a network embedding for each gene, for use as features in downstream models."""
    return embeddings.embed_genes(Workspace(spark, folder).network)
