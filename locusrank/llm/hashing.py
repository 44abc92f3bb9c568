"""Hashing and seeded random numbers that are deterministic across processes, plus whitespace tokenisation."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words: ``distinct[sequence]`` is the flattened list; text ``i`` has ``counts[i]`` words."""

    distinct: pa.Array
    sequence: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenisedTexts:
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_nonempty).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
        minlength=len(texts),
    )
    return TokenisedTexts(words.dictionary, words.indices.to_numpy(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_random_uint64(keys: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Generate a row of ``count`` pseudorandom 64-bit integers per key, determined only by the key and the seed."""
    states = mix64(mix64(np.asarray(keys, np.uint64) + GOLDEN_GAMMA) + np.uint64(seed))
    return mix64(
        states[:, None] + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )


def binomial_upper_bound(num_trials: int, probability: float, miss_rate: float) -> int:
    """Return the smallest k such that P(X > k) <= ``miss_rate``, for X ~ Binomial(``num_trials``, ``probability``)."""
    tail_probability = 0.0
    for k in range(num_trials, 0, -1):
        tail_probability += (
            math.comb(num_trials, k)
            * probability**k
            * (1 - probability) ** (num_trials - k)
        )
        if tail_probability > miss_rate:
            return k
    return 0
