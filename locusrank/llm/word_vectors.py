"""Word vectors built by random indexing and pooled into document vectors.

Words are hashed into a fixed number of slots, each with a sparse random *index vector* of a few +1 and -1 entries.
A word's *context vector* is the sum of its neighbours' index vectors over the whole corpus, so words used in similar
contexts get similar vectors. Spelling features (case, digits, punctuation, length) also have index vectors, which
lets a model generalize to rare words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from locusrank.llm.hashing import hash_strings, generate_random_uint64, split_words
from locusrank.llm.workers import (
    as_lists,
    as_matrix,
    map_batches,
    sizes_to_offsets,
    text_chunks,
    utf8_bytes,
    sanitize_text,
)

SLOTS = 1 << 14
DIMENSIONS = 32
POOLED_DIMENSIONS = 2 * DIMENSIONS + 2
_NONZERO = 4
_MAX_WORD_LENGTH = 16
_WORDS_PER_BLOCK = 1 << 14
# Character class per byte: "A" for uppercase, "0" for digits, "a" for lowercase and non-ASCII, else the byte itself.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


@dataclass(frozen=True)
class WordVectors:
    """Trained word vectors. ``contexts`` holds one unit-length context vector per slot."""

    contexts: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, variance, and mean squared distance between consecutive word vectors.

        The last two are low for repetitive text. A text with no words gets a row of zeros.
        """
        words = split_words(texts)
        vectors = np.hstack(
            [
                self.contexts[_hash_to_slots(words.distinct)],
                _spelling_vectors(words.distinct),
            ]
        )
        pooled = np.zeros((len(texts), POOLED_DIMENSIONS))
        for row, sequence in zip(
            pooled, np.split(words.sequence, sizes_to_offsets(words.counts)[1:-1])
        ):
            for start in range(0, len(sequence), _WORDS_PER_BLOCK):
                window = vectors[sequence[start : start + _WORDS_PER_BLOCK + 1]]
                block = window[:_WORDS_PER_BLOCK]
                deltas = window[1:] - window[:-1]
                row[:-2] += block.sum(axis=0)
                row[-2:] += np.vdot(block, block), np.vdot(deltas, deltas)
        pooled /= np.maximum(words.counts, 1)[:, None]
        pooled[:, -2] -= np.square(pooled[:, :-2]).sum(axis=1)
        pooled[:, -2:] *= (words.counts / np.maximum(words.counts - 1, 1))[:, None]
        return pooled


def train_word_vectors(docs: DataFrame) -> WordVectors:
    """Train context vectors on ``text``. Each task emits at most one row per slot, regardless of input size."""
    partial_sums = map_batches(
        docs.select(sanitize_text("text")),
        _sum_context_vectors,
        "slot long, context array<long>",
    )
    totals = (
        partial_sums.groupBy("slot")
        .agg(array(*(F.sum(col("context")[dim]) for dim in range(DIMENSIONS))))
        .toArrow()
    )
    contexts = _index_vectors(SLOTS)
    if len(totals):
        contexts[totals[0].to_numpy()] += as_matrix(totals[1].combine_chunks())
    return WordVectors(
        contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    positions, signs = _index_entries(SLOTS)
    sums = np.zeros((SLOTS, DIMENSIONS), np.int64)
    for texts in text_chunks(batch[0] for batch in batches):
        words = split_words(texts)
        slots = _hash_to_slots(words.distinct)[words.sequence]
        text_ids = np.repeat(np.arange(len(texts)), words.counts)
        is_same_text = text_ids[:-1] == text_ids[1:]
        left_slots = slots[:-1][is_same_text]
        right_slots = slots[1:][is_same_text]
        for word_slots, neighbour_slots in (
            (left_slots, right_slots),
            (right_slots, left_slots),
        ):
            for position, sign in zip(positions, signs):
                np.add.at(
                    sums.ravel(),
                    word_slots * DIMENSIONS + position[neighbour_slots],
                    sign[neighbour_slots],
                )
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"slot": nonzero_slots, "context": as_lists(sums[nonzero_slots])}
    )


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    return (hash_strings(words) % SLOTS).astype(np.int64)


def _spelling_vectors(words: pa.Array) -> np.ndarray:
    """Average the index vectors of four features: the classes of the first, middle and last bytes, and word length."""
    data, offsets = utf8_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    byte_classes = (
        _BYTE_CLASSES[data[offset]] for offset in (first, (first + last) // 2, last)
    )
    features = [*byte_classes, np.minimum(last - first, _MAX_WORD_LENGTH)]
    return sum(
        _index_vectors(256, seed)[feature] for seed, feature in enumerate(features, 1)
    ) / len(features)


def _index_entries(count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the nonzero entries of ``count`` index vectors, one column per vector."""
    bits = np.ascontiguousarray(
        generate_random_uint64(np.arange(count), _NONZERO, seed).T
    )
    return (bits % DIMENSIONS).astype(np.int64), np.where(bits >> 63, 1, -1)


def _index_vectors(count: int, seed: int = 0) -> np.ndarray:
    positions, signs = _index_entries(count, seed)
    vectors = np.zeros((count, DIMENSIONS), np.float32)
    np.add.at(vectors, (np.arange(count), positions), signs)
    return vectors
