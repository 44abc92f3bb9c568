"""Calibration of model scores to the expected fraction of known genes, using isotonic regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from locusrank.analysis.scorers import best_scores
from locusrank.plans.groups import SLICE, in_slices, with_running_aggregates
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules

_SLICES_PER_MERGE = 16


def calibrate(scored: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Return one row per distinct per-gene best score, with the non-decreasing least-squares fit as ``calibrated``.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each task-sized score
    range is therefore pooled independently, and adjacent ranges are then merged until only one remains.
    Blocks have distinct known-gene fractions, so n genes produce at most about n ** (2/3) blocks.
    """
    points = (
        best_scores(scored, rules)
        .where(col("rf_score").isNotNull())
        .groupBy("rf_score")
        .agg(count("*").alias("gene_count"), count_if("known").alias("known_genes"))
    )
    points = in_slices(points, [], ["rf_score"]).withColumnRenamed(SLICE, "slice")
    blocks = _pool_each_slice(points)
    max_slice_id = points.agg(F.max("slice")).first()[0]
    while max_slice_id:
        blocks = _pool_each_slice(
            blocks.withColumn("slice", floor(col("slice") / _SLICES_PER_MERGE))
        )
        max_slice_id //= _SLICES_PER_MERGE

    block_means = blocks.select(
        "rf_score", (col("known_genes") / col("gene_count")).alias("step")
    )
    points_with_means = materialize(
        points.drop("slice").join(block_means, "rf_score", "left")
    )
    return with_running_aggregates(
        points_with_means, [], ["rf_score"], "max", calibrated=col("step")
    ).drop("step")


def _pool_each_slice(points: DataFrame) -> DataFrame:
    """Pool adjacent violators within each slice, returning one row per block with its minimum score and total counts."""

    def pool_adjacent_violators(pdf):
        pdf = pdf.sort_values("rf_score")
        blocks = []
        for row_idx, (gene_count, known_count) in enumerate(
            zip(pdf["gene_count"].tolist(), pdf["known_genes"].tolist())
        ):
            start_idx = row_idx
            while blocks and blocks[-1][2] * gene_count >= known_count * blocks[-1][1]:
                start_idx, prev_gene_count, prev_known_count = blocks.pop()
                gene_count = gene_count + prev_gene_count
                known_count = known_count + prev_known_count
            blocks.append((start_idx, gene_count, known_count))
        start_indices, gene_count, known_count = map(list, zip(*blocks))
        return pdf.iloc[start_indices].assign(
            gene_count=gene_count, known_genes=known_count
        )

    return points.groupBy("slice").applyInPandas(pool_adjacent_violators, points.schema)
