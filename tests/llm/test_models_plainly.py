"""End-to-end tests of the language and quality models against reference implementations.

The references share only their random number generation with the code under test.
"""

import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import xxhash

from locusrank.llm.hashing import generate_random_uint64
from locusrank.llm.language import identify_languages, train_language_model
from locusrank.llm.quality_classifier import train_quality_model, score_quality
from locusrank.llm.word_vectors import DIMENSIONS, SLOTS
from tests.llm import plain
from tests.llm.corpus import LABELS, documents, generate_text, table


def clip_to_unit_norm(vector: np.ndarray) -> np.ndarray:
    return vector / max(np.linalg.norm(vector), 1)


def profile(text: str) -> np.ndarray:
    def encode_char(char: str) -> np.ndarray:
        return 1 - 2.0 * np.unpackbits(
            generate_random_uint64([0 if char == " " else ord(char)], 16).view(np.uint8)
        )

    normalized = (
        f" {''.join(char.lower() if char.isalpha() else ' ' for char in text)} "
    )
    trigrams = [
        normalized[i : i + 3]
        for i in range(len(normalized) - 2)
        if "  " not in normalized[i : i + 3]
    ]
    return sum(
        np.roll(encode_char(a), 128) * np.roll(encode_char(b), 64) * encode_char(c)
        for a, b, c in trigrams
    )


def index_vector(key: int, seed: int = 0) -> np.ndarray:
    vector = np.zeros(DIMENSIONS)
    for bits in generate_random_uint64([key], 4, seed)[0].tolist():
        vector[bits % DIMENSIONS] += 1 if bits >> 63 else -1
    return vector


def spelling_vector(word: str) -> np.ndarray:
    word_shape = re.sub(
        b"[0-9]",
        b"0",
        re.sub(b"[A-Z]", b"A", re.sub(b"[a-z\x80-\xff]", b"a", word.encode())),
    )
    features = (
        word_shape[0],
        word_shape[(len(word_shape) - 1) // 2],
        word_shape[-1],
        min(len(word_shape) - 1, 16),
    )
    return np.mean(
        [index_vector(feature, seed) for seed, feature in enumerate(features, 1)],
        axis=0,
    )


def test_language_predictions_and_scores_match_reference(spark):
    rng = random.Random(23)
    languages = {"aa": "ta ri Mon el", "bb": "sch ü ein ta", "cc": "é eau ri 7"}
    rows = [
        (i, generate_text(rng, 5 + i, languages[lang]), lang)
        for i, lang in enumerate([*languages] * 8)
    ]
    prototypes = {
        lang: clip_to_unit_norm(
            sum(profile(row[1]) for row in rows[:15] if row[2] == lang)
        )
        for lang in languages
    }
    for row in identify_languages(
        documents(spark, rows), train_language_model(documents(spark, rows[:15]))
    ).collect():
        score, lang = max(
            (clip_to_unit_norm(profile(row.text)) @ prototype, lang)
            for lang, prototype in prototypes.items()
        )
        assert row.lang_pred == lang and abs(row.score - score) < 1e-8


def test_quality_scores_match_reference(spark):
    rng = random.Random(24)
    texts = [
        generate_text(rng, 2 + i % 30, "ta Ri 7 é #" if i % 2 else "ta ri mon el")
        for i in range(60)
    ]
    labels = spark.createDataFrame(
        table(LABELS, [(i, int(rng.random() < 0.3 + i % 2 * 0.4)) for i in range(40)])
    )
    docs = documents(spark, enumerate(texts))
    model = train_quality_model(docs, labels)

    def hash_to_slot(word: str) -> int:
        return xxhash.xxh3_64_intdigest(word.encode()) % SLOTS

    contexts = defaultdict(float)
    for left, right in (
        pair
        for text in texts
        for pair in pairwise(map(hash_to_slot, plain.words(text)))
    ):
        contexts[left] += index_vector(right)
        contexts[right] += index_vector(left)

    def embed_word(word: str) -> np.ndarray:
        return np.concatenate(
            [
                clip_to_unit_norm(
                    contexts[hash_to_slot(word)] + index_vector(hash_to_slot(word))
                ),
                spelling_vector(word),
            ]
        )

    network = model.network
    for row in score_quality(docs, model).collect():
        vectors = np.array(list(map(embed_word, plain.words(row.text))))
        variance = vectors.var(axis=0, ddof=1).sum()
        mean_sq_diff = np.square(np.diff(vectors, axis=0)).sum(axis=1).mean()
        features = (
            np.array([*vectors.mean(axis=0), variance, mean_sq_diff]) - network.centre
        ) / network.scale
        logit = [
            *np.maximum([*features, 1] @ network.layers[0], 0),
            1,
        ] @ network.layers[1]
        assert abs(row.score - 1 / (1 + np.exp(-logit / network.temperature))) < 1e-4
