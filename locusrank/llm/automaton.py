"""N-gram extraction for a block of texts, and a weighted backoff automaton for scoring the block.

The model interpolates each order with the next lower one. For a context ``h`` with count ``c(h)``::

    P(w | h) = (c(hw) + m(h) * P(w | h without its first word)) / (c(h) + m(h))

As in Witten-Bell smoothing, the mass ``m(h)`` reserved for unseen words depends on the context's number of distinct
continuations. That number is estimated with Heaps' law fitted to the corpus, so all weights derive from raw counts.
Unigrams use add-0.5 smoothing.

Each observed context is a state of the automaton, and each observed n-gram is an arc weighted by its full interpolated
probability. If a word has no arc, the automaton takes the failure arc to the shorter context, applies the backoff
weight ``m(h) / (c(h) + m(h))`` and retries. The root has an arc for every word.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from locusrank.llm.hashing import GOLDEN_GAMMA, mix64
from locusrank.llm.workers import sizes_to_offsets

# End-of-text token. As a context it marks the start of the next text and resets the history.
END_TOKEN = 0
_LANE_TOKENS = 128


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order, sorted by ``context`` and last ``word``.

    ``context`` and ``suffix`` index the n-gram without its last or first word, respectively, in the previous level.
    ``keys`` are 64-bit hashes that are stable across blocks. ``ending_at`` maps each token position to the n-gram that
    ends there, or to -1 if it is too close to the start of its text.
    """

    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    keys: np.ndarray
    ending_at: np.ndarray


def iter_ngram_levels(vocab: np.ndarray, tokens: np.ndarray) -> Iterator[NgramLevel]:
    """Yield n-gram levels from unigrams up. ``tokens`` index ``vocab``, the hashes of the block's distinct words."""
    root = np.zeros(len(vocab), np.int32)
    level = NgramLevel(root, np.arange(len(vocab), dtype=np.int32), root, vocab, tokens)
    contexts = tokens
    while True:
        yield level
        # The final end token wraps around to serve as the first text's start context.
        level = _build_next_level(level, np.roll(contexts, 1), vocab, tokens)
        contexts = np.where(tokens == END_TOKEN, -1, level.ending_at)


def _build_next_level(
    previous: NgramLevel, contexts: np.ndarray, vocab: np.ndarray, tokens: np.ndarray
) -> NgramLevel:
    positions = np.flatnonzero(contexts >= 0)
    codes, inverse = np.unique(
        contexts[positions].astype(np.int64) * len(vocab) + tokens[positions],
        return_inverse=True,
    )
    context, word = (part.astype(np.int32) for part in np.divmod(codes, len(vocab)))
    suffix = np.empty(len(codes), np.int32)
    ending_at = np.full(len(tokens), -1, np.int32)
    suffix[inverse], ending_at[positions] = previous.ending_at[positions], inverse
    return NgramLevel(
        context,
        word,
        suffix,
        mix64(previous.keys[context] * GOLDEN_GAMMA + vocab[word]),
        ending_at,
    )


@dataclass(frozen=True)
class Smoothing:
    """Smoothing based on total and ``distinct`` training token counts. Higher ``caution`` favours shorter contexts."""

    tokens: int
    distinct: int
    caution: float

    def single_words(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities, treating all out-of-vocabulary words as a single word."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))

    def kept_mass(self, context_counts: np.ndarray) -> np.ndarray:
        heaps_exponent = math.log(self.distinct + 2) / math.log(self.tokens + 2)
        return self.caution * np.maximum(context_counts, 1) ** heaps_exponent


class Automaton:
    """The subset of the model reachable from one block, built from its n-gram levels and their corpus-wide counts.

    States are numbered level by level, with the root as 0. Arcs are keyed by ``state * vocabulary size + word``.
    """

    def __init__(
        self,
        levels: Sequence[NgramLevel],
        counts: Sequence[np.ndarray],
        smoothing: Smoothing,
    ) -> None:
        self._words = len(counts[0])
        self._order = len(levels)
        first_state = sizes_to_offsets([1, *map(len, counts)])
        arcs = []
        failure_arcs = [(np.zeros(1, np.int32), np.zeros(1))]
        probability = smoothing.single_words(counts[0])
        target = np.zeros(1, np.int32)
        for depth, (level, count) in enumerate(zip(levels, counts)):
            if depth:
                totals = counts[depth - 1]
                mass = smoothing.kept_mass(counts[depth - 1])
                probability = (
                    count + mass[level.context] * probability[level.suffix]
                ) / (totals + mass)[level.context]
                failure_arcs.append(
                    (
                        first_state[depth - 1] + levels[depth - 1].suffix,
                        np.log10(mass / (totals + mass)),
                    )
                )
            is_state = (
                (count > 0)
                & (depth + 1 < self._order)
                & ((level.word != END_TOKEN) | (depth == 0))
            )
            target = np.where(
                is_state,
                first_state[depth + 1] + np.arange(len(count)),
                target[level.suffix],
            )
            has_arc = (count > 0) | (depth == 0)
            labels = (
                first_state[depth] + level.context[has_arc]
            ) * self._words + level.word[has_arc]
            arcs.append(
                (
                    labels,
                    np.log10(probability[has_arc]),
                    target[has_arc].astype(np.int32),
                )
            )
        self._labels, self._weights, self._targets = map(np.concatenate, zip(*arcs))
        self._fallbacks, self._penalties = map(np.concatenate, zip(*failure_arcs))

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of every token in a single left-to-right pass.

        Tokens are split into lanes that advance in lockstep. A state depends on at most ``order - 1`` words, so
        overlapping each lane with the previous one by that many tokens reproduces the previous lane's final state.
        """
        overlap = self._order - 1
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (overlap, num_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=END_TOKEN,
        )
        states = np.zeros(num_lanes, np.int64)
        weights = np.empty((overlap + _LANE_TOKENS, num_lanes))
        for step in range(len(weights)):
            weights[step] = self._advance(
                states, padded[step::_LANE_TOKENS][:num_lanes]
            )
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by its word, and return the summed weights of the arcs taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            labels = states[pending] * self._words + words[pending]
            sort_order = labels.argsort()
            pending = pending[sort_order]
            labels = labels[sort_order]
            arcs = np.searchsorted(self._labels, labels).clip(max=len(self._labels) - 1)
            found = self._labels[arcs] == labels
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._penalties[states[pending]]
            states[pending] = self._fallbacks[states[pending]]
        return weights
