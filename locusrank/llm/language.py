"""Language identification with hyperdimensional profiles.

Each letter maps to a random bipolar (+1/-1) vector. An n-gram vector binds its letter vectors by multiplication, with
each permuted once per subsequent position. A text's profile bundles its n-gram vectors by addition, and a language's
prototype bundles all of its training texts. Each text is assigned the language whose prototype has the highest cosine
similarity to its profile.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from locusrank.llm.hashing import GOLDEN_GAMMA, generate_random_uint64
from locusrank.llm.workers import (
    as_lists,
    chunk_slices,
    code_points,
    map_batches,
    map_texts,
    utf8_bytes,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_SEPARATOR_SYMBOL = 0
_NGRAMS_PER_BLOCK = 1024


@dataclass(frozen=True)
class TextProfiler:
    """Encodes texts as profiles. ``dimensions`` must be a multiple of 64, and the n-gram ``order`` at least 2."""

    dimensions: int = 1024
    order: int = 3
    seed: int = 0

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Return the summed profile of each group of texts. Group ids start at 0."""
        ngrams, ngram_ids, occurrence_groups = self._ngrams(texts, group_ids)
        profiles = np.zeros((group_ids.max() + 1, self.dimensions))
        flat_indices = np.sort(ngram_ids * len(profiles) + occurrence_groups)
        for start in range(0, len(ngrams), _NGRAMS_PER_BLOCK):
            vectors = self.bind(ngrams[start : start + _NGRAMS_PER_BLOCK])
            low = start * len(profiles)
            high = (start + len(vectors)) * len(profiles)
            counts = np.bincount(
                flat_indices[slice(*np.searchsorted(flat_indices, [low, high]))] - low,
                minlength=high - low,
            )
            profiles += counts.reshape(len(vectors), -1).T.astype(np.float32) @ vectors
        return profiles

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a vector. On packed sign bits, XOR multiplies and rotation permutes."""
        sign_bits = np.zeros((len(ngrams), self.dimensions // 64), "<u8")
        for letters in ngrams.T:
            sign_bits = np.roll(sign_bits, 1, axis=1) ^ generate_random_uint64(
                letters, self.dimensions // 64, self.seed
            )
        return (
            1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)

    def _ngrams(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams, plus the n-gram id and group id of each occurrence.

        Texts are padded with a separator at both ends. N-grams with consecutive separators are dropped, so none spans
        two texts.
        """
        padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
        symbols = _build_symbol_table()[code_points(utf8_bytes(padded)[0])]
        is_double_separator = (symbols[:-1] == _SEPARATOR_SYMBOL) & (
            symbols[1:] == _SEPARATOR_SYMBOL
        )
        num_windows = max(len(symbols) - self.order + 1, 0)
        hashes = symbols[:num_windows].astype(np.uint64)
        is_invalid = np.zeros(num_windows, bool)
        for offset in range(1, self.order):
            hashes = hashes * GOLDEN_GAMMA + symbols[offset : offset + num_windows]
            is_invalid |= is_double_separator[offset - 1 : offset - 1 + num_windows]

        starts = np.flatnonzero(~is_invalid)
        encoded = pa.array(hashes[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        distinct_starts = np.zeros(len(encoded.dictionary), np.int64)
        distinct_starts[ngram_ids] = starts
        occurrence_groups = np.repeat(group_ids, pc.utf8_length(padded).to_numpy())[
            starts
        ]
        return (
            symbols[distinct_starts[:, None] + np.arange(self.order)],
            ngram_ids,
            occurrence_groups,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the sorted language labels and a unit-norm prototype for each."""

    profiler: TextProfiler
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        profiles = _normalise_rows(self.profiler.bundle(texts, np.arange(len(texts))))
        similarities = np.column_stack(
            [profiles @ self.prototypes.T, np.full(len(texts), -np.inf)]
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_indices = np.where(
            has_letter, similarities.argmax(axis=1), len(self.languages)
        )
        scores = similarities[np.arange(len(texts)), best_indices].clip(0, 1).round(9)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def train_language_model(
    examples: DataFrame, profiler: TextProfiler = TextProfiler()
) -> LanguageModel:
    """Train one prototype per ``lang`` from ``text``. Rows without a language or without letters are ignored.

    Each task emits one vector per language, regardless of its row count. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
                labels = batch["lang"][chunk].dictionary_encode()
                profiles = profiler.bundle(
                    batch["text"][chunk], labels.indices.to_numpy()
                )
                for language, profile in zip(labels.dictionary.to_pylist(), profiles):
                    sums[language] += profile
        if sums:
            yield pa.record_batch(
                {
                    "lang": list(sums),
                    "profile": as_lists(np.array(list(sums.values()), np.int64)),
                }
            )

    labelled = examples.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    language_profiles = (
        map_batches(
            labelled, sum_partition_profiles, "lang string, profile array<long>"
        )
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    prototypes = {
        language: profile for language, profile in language_profiles if any(profile)
    }
    matrix = np.array(list(prototypes.values()), float).reshape(-1, profiler.dimensions)
    return LanguageModel(profiler, tuple(prototypes), _normalise_rows(matrix))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from ``text`` alone, adding ``lang_pred`` and ``score``.

    ``score`` is the cosine similarity to the predicted language's prototype, clipped at 0. Texts that are null or have
    no letters get ``und`` and 0, as do all texts if the model has no languages. Ties go to the first language in sorted
    order. Rows are classified independently, so duplicate rows are preserved and empty input gives empty output.
    Output columns overwrite existing columns of the same name. A very long text is profiled whole in its own chunk,
    using a few dozen times its size in memory.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        "text",
        lambda texts: broadcast_model.value.predict(texts),
        "lang string, score double",
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@cache
def _build_symbol_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters, keeps combining marks and maps the rest to the separator."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            (
                ord(c.lower()[0])
                if unicodedata.category(c)[0] in "LM"
                else _SEPARATOR_SYMBOL
            )
            for c in characters
        ),
        "u4",
    )
