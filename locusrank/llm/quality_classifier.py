"""Text quality classifier: a small calibrated network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from locusrank.llm.network import Network, fit_calibrated
from locusrank.llm.word_vectors import (
    POOLED_DIMENSIONS,
    WordVectors,
    train_word_vectors,
)
from locusrank.llm.workers import as_lists, map_texts
from locusrank.plans.joins import broadcast_if_small

MAX_EXAMPLES = 20_000
QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, texts: pa.Array) -> pa.Array:
        pooled = self.vectors.pool(texts)
        return pa.array(
            np.where(pooled.any(axis=1), self.network.probabilities(pooled), 0).round(9)
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all texts and the network on at most ``max_examples`` labelled documents.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Other label values are ignored, as are documents with
    conflicting labels or a null id. Examples are sampled by lowest id hash and duplicate rows count once, so the model
    is independent of row order and partitioning. With no training examples, it scores 0.5.
    """
    vectors = train_word_vectors(docs)
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    pooled = map_texts(
        "text",
        lambda texts: as_lists(broadcast_vectors.value.pool(texts)),
        "array<double>",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, 32 * max_examples), "doc_id")
        .select("doc_id", "label", pooled.alias("pooled"))
        .groupBy("doc_id", "label")
        .agg(F.max("pooled").alias("pooled"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_DIMENSIONS)
    )
    return QualityModel(vectors, fit_calibrated(features, examples["label"].to_numpy()))


def quality_score(model: QualityModel) -> Column:
    """Return the probability of label 1 based only on ``text``. Null texts and texts with no words score 0."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts("text", lambda texts: broadcast_model.value.score(texts), "double")


def is_high_quality(model: QualityModel) -> Column:
    return quality_score(model) >= QUALITY_THRESHOLD


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (see :func:`quality_score`) and ``predicted`` (1 if ``score >= QUALITY_THRESHOLD``, otherwise 0).

    Rows are scored independently, so duplicates are preserved and empty input gives empty output. Existing columns with
    these names are overwritten. Very long texts are pooled in bounded chunks of words, without truncation.
    """
    score = quality_score(model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= QUALITY_THRESHOLD).cast("int")}
    )
