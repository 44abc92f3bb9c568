"""Shingle sets, b-bit MinHash signatures, and join keys for finding similar signatures by Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from locusrank.llm.hashing import (
    GOLDEN_GAMMA,
    binomial_upper_bound,
    hash_strings,
    mix64,
    generate_random_uint64,
    split_words,
)
from locusrank.llm.workers import as_lists, as_matrix, sizes_to_offsets

SYMBOL_BITS = 16
_SHINGLES_PER_BLOCK = 1024

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text produces a single shingle containing all its words.
        percent: Minimum Jaccard similarity between two shingle sets, in percent.
        symbols: Signature length. Each symbol is the low ``SYMBOL_BITS`` bits of one MinHash value.
        chunk_errors: Mismatched symbols allowed per chunk. Higher values give longer, more selective keys, but more
            of them.
        miss_rate: Probability that a pair exactly at the threshold has a Hamming distance above :attr:`radius`.
    """

    shingle_words: int = 5
    percent: int = 80
    symbols: int = 128
    chunk_errors: int = 1
    miss_rate: float = 1e-5

    @cached_property
    def radius(self) -> int:
        """Maximum Hamming distance, in symbols, between near-duplicate signatures, derived from the binomial tail."""
        return binomial_upper_bound(
            self.symbols,
            (1 - self.percent / 100) * (1 - 2**-SYMBOL_BITS),
            self.miss_rate,
        )

    @cached_property
    def key_places(self) -> list[tuple[int, ...]]:
        """Signature positions for each join key: one chunk with ``chunk_errors`` of its positions omitted.

        There are enough chunks that, with up to :attr:`radius` mismatches, some chunk has at most ``chunk_errors`` of
        them (pigeonhole principle). Two signatures within the radius therefore share at least one key.
        """
        chunks = np.array_split(
            np.arange(self.symbols), self.radius // (self.chunk_errors + 1) + 1
        )
        if len(chunks[-1]) <= self.chunk_errors:
            raise ValueError("the similarity is too low for signatures of this length")
        return [
            subset
            for chunk in chunks
            for subset in combinations(chunk.tolist(), len(chunk) - self.chunk_errors)
        ]

    def similar(self, intersection_size: Counts, total_size: Counts) -> Counts:
        """Return whether two sets meet the Jaccard threshold. ``total_size`` is the sum of both set sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def full_sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct 64-bit shingle hashes and its signature."""
        sets = list(self._sets(texts))
        shingles = pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )
        signatures = as_lists(
            np.array([self._signature(shingle_set) for shingle_set in sets])
        )
        return pa.StructArray.from_arrays(
            [shingles, signatures], ["shingles", "signature"]
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its signature."""
        sets = list(self._sets(texts))
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets],
                pa.binary(),
            ),
            "signature": as_lists(
                np.array([self._signature(shingle_set) for shingle_set in sets])
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def keys(self, signatures: pa.ListArray) -> pa.ListArray:
        terms = mix64(
            as_matrix(signatures).astype(np.uint64)
            + generate_random_uint64([0], self.symbols)
        ).T.copy()
        return as_lists(
            np.column_stack(
                [terms[list(idx)].sum(axis=0) for idx in self.key_places]
            ).view(np.int64)
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.distinct)[words.sequence]
        ngram_hashes = [word_hashes]
        for length in range(1, self.shingle_words):
            ngram_hashes.append(
                mix64(ngram_hashes[-1][:-1] * GOLDEN_GAMMA + word_hashes[length:])
            )
        for start, stop in pairwise(sizes_to_offsets(words.counts).tolist()):
            extra_words = max(min(stop - start, self.shingle_words), 1) - 1
            shingles = np.sort(ngram_hashes[extra_words][start : stop - extra_words])
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def _signature(self, shingles: np.ndarray) -> np.ndarray:
        multipliers, offsets = self._permutations
        min_hashes = np.full(self.symbols, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_BLOCK
            ].astype(np.uint32)
            permuted += offsets
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        return min_hashes.astype(np.int16)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        multipliers, offsets = generate_random_uint64([1, 2], self.symbols).astype(
            np.uint32
        )[:, :, None]
        return multipliers | 1, offsets
