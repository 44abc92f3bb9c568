"""Tests for the backoff automaton against the recursive reference n-gram model."""

import random
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from locusrank.llm import queries
from locusrank.llm.automaton import END_TOKEN, Automaton, Smoothing, iter_ngram_levels
from locusrank.llm.lm_scoring import score_texts
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize("order", [1, 2, 3, 5])
@pytest.mark.parametrize("context", [[], [1], [2, 1], [3, 3, 1, 2], [4, 1], [1, 4]])
def test_next_token_probabilities_sum_to_one(order, context):
    # The training data covers words 1 to 3 and the end token. Word 4 represents all out-of-vocabulary words.
    train_tokens = [*np.random.default_rng(0).integers(0, 4, 300), END_TOKEN]
    tokens = np.array(
        [
            *train_tokens,
            *(token for word in range(5) for token in (*context, word, END_TOKEN)),
        ],
        np.int32,
    )
    levels = list(
        islice(iter_ngram_levels(np.arange(5, dtype=np.uint64), tokens), order)
    )
    counts = [
        np.bincount(
            level.ending_at[: len(train_tokens)] + 1, minlength=len(level.keys) + 1
        )[1:]
        for level in levels
    ]
    log_probs = Automaton(
        levels, counts, Smoothing(len(train_tokens), 4, 1.0)
    ).traverse(tokens)
    assert (
        10 ** log_probs[len(train_tokens) + len(context) :: len(context) + 2]
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (4, 3000)])
def test_edge_case_and_repetitive_text_scores_match_reference_across_block_sizes(
    spark, order, block_bytes
):
    rng = random.Random(18)
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n_words, "so so so " + generate_text(rng, n_words, "a B"))
            for n_words in range(150)
        ),
    ]
    model = plain.NgramModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    scores_df = score_texts(
        documents(spark, rows), col("doc_id") % 3 != 0, order, block_bytes=block_bytes
    )
    expected = [
        (doc_id, len(plain.words(text)) + 1, model.total, model.score(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "train_tokens", "score"), expected
    )


def test_scores_empty_texts_without_training_data(spark):
    scores_df = score_texts(documents(spark, [(1, None), (2, "")]), lit(False))
    assert_same_rows(scores_df, [(doc_id, 1, 0, 0, 0.0, 0.0, 1.0) for doc_id in (1, 2)])


def test_ngram_model_outperforms_baseline_on_held_out_documents(spark, data_root):
    scores_df = queries.text_probabilities(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    baseline_score, model_score = scores_df.agg(
        F.sum("base_score"), F.sum("score")
    ).first()
    assert baseline_score < model_score < 0
