"""Tests for language identification and the quality classifier: components, edge cases and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from locusrank.llm import queries, word_vectors
from locusrank.llm.language import (
    TextProfiler,
    identify_languages,
    train_language_model,
)
from locusrank.llm.network import fit_calibrated
from locusrank.llm.quality_classifier import train_quality_model, score_quality
from locusrank.llm.sampling import in_fold
from tests.llm.corpus import (
    LABELS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_same_rows


def test_profile_is_sum_of_trigram_vectors():
    profiler = TextProfiler(dimensions=256)

    def encode_trigram(ngram: str) -> np.ndarray:
        letter_vectors = profiler.bind(
            np.array([[0 if letter == " " else ord(letter)] for letter in ngram])
        )
        return (
            np.roll(letter_vectors[0], 128)
            * np.roll(letter_vectors[1], 64)
            * letter_vectors[2]
        )

    profiles = profiler.bundle(pa.array(["Éb a, 1", "", "aaaa"]), np.arange(3))
    assert np.array_equal(
        profiles[0], sum(map(encode_trigram, [" éb", "éb ", "b a", " a "]))
    )
    assert not profiles[1].any()
    assert np.array_equal(
        profiles[2], sum(map(encode_trigram, [" aa", "aaa", "aaa", "aa "]))
    )


def test_language_accuracy_on_held_out_documents(spark, data_root):
    ground_truth = {
        row["doc_id"]: row["lang"]
        for row in read_rows(data_root / "sf0.01", "documents")
    }
    rows = (
        queries.document_languages(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == ground_truth[row.doc_id] for row in rows]) > 0.98


def test_language_identification_handles_edge_cases_non_latin_scripts_and_ties(spark):
    rng = random.Random(7)
    han = " ".join(chr(0x4E00 + offset) for offset in range(40))
    latin = generate_text(rng, 500)
    cyrillic = generate_text(rng, 500, "да ни мо ск ра")
    chinese = generate_text(rng, 3000, han)
    examples = [
        (1, latin, "b"),
        (2, latin, "a"),
        (3, cyrillic, "ru"),
        (4, chinese, "zh"),
        (5, "12", "x"),
        (6, latin),
    ]
    model = train_language_model(documents(spark, [*examples, (7, None, "y")]))
    assert model.languages == ("a", "b", "ru", "zh")

    rows = [
        *make_edge_case_rows(),
        (100, latin),
        (101, generate_text(rng, 30, "ДА НИ МО СК РА")),
        (102, generate_text(rng, 200, han)),
    ]
    predictions = (
        identify_languages(documents(spark, rows), model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert len(predictions) == len(rows) and by_id[100] == ("a", 1.0)
    assert (by_id[101][0], by_id[102][0]) == ("ru", "zh")
    assert {by_id[doc_id] for doc_id in (0, 1, 2, 3, 13)} == {("und", 0.0)}


def test_held_out_labels_and_languages_do_not_leak_into_predictions(
    spark, data_root, tmp_path
):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.001"), name)
        for name in ("documents", "labels")
    )
    docs = docs.withColumns(
        {
            "lang": when(in_fold(0, 5), "xx").otherwise(col("lang")),
            "source": lit("other"),
        }
    )
    labels = labels.withColumn(
        "quality", F.abs(in_fold(1, 3).cast("int") - col("quality"))
    )
    for name, df in (("documents", docs), ("labels", labels)):
        df.repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (queries.document_languages, queries.quality_scores):
        assert_same_rows(
            query(spark, str(tmp_path)),
            query(spark, str(data_root / "sf0.001")).collect(),
        )


def test_words_with_same_context_have_similar_vectors(spark):
    rows = [
        (i, text)
        for i, text in enumerate(
            ["the cat sleeps", "the dog sleeps", "one two three"] * 50
        )
    ]
    cat, dog, two = word_vectors.train_word_vectors(documents(spark, rows)).pool(
        pa.array(["cat", "dog", "two"])
    )
    context_dims = slice(word_vectors.DIMENSIONS)
    assert (
        cat[context_dims] @ dog[context_dims] > 0.99
        and cat[context_dims] @ two[context_dims] < 0.6
    )


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(6000, 2))
    labels = (rng.random(6000) < 1 / (1 + np.exp(-4 * features.prod(axis=1)))).astype(
        float
    )
    scores = fit_calibrated(features[:2000], labels[:2000]).probabilities(
        features[2000:]
    )
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.75
    for bin_start in (0, 0.25, 0.5, 0.75):
        in_bin = (bin_start <= scores) & (scores < bin_start + 0.25)
        assert labels[2000:][in_bin].mean() == pytest.approx(
            scores[in_bin].mean(), abs=0.05
        )


def test_quality_recall_per_class_on_held_out_documents(spark, data_root):
    ground_truth = {
        row["doc_id"]: row["quality"]
        for row in read_rows(data_root / "sf0.01", "labels")
    }
    rows = (
        queries.quality_scores(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if ground_truth.get(row.doc_id) == label
                ]
            )
            > 0.94
        )


@pytest.mark.parametrize(
    "labels, low, high",
    [
        ([(5, None), (6, 2), (7, 0), (7, 1), (None, 1), (999, 1)], 0.5, 0.5),
        ([(5, 1), (6, 1), (6, 1)], 0.5, 1),
    ],
)
def test_quality_model_scores_edge_cases_with_invalid_or_single_class_labels(
    spark, labels, low, high
):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    scored = score_quality(
        docs, train_quality_model(docs, spark.createDataFrame(table(LABELS, labels)))
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert low <= row.score <= high if (row.text or "").strip() else row.score == 0
        assert row.predicted == (row.score >= 0.5)
