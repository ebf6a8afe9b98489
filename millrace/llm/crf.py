"""A linear-chain conditional random field with the labels *clean* and *marked* (Lafferty et al., 2001).

With two labels, the model reduces to a unary score for each marked word and a transition score for adjacent marked
words. Texts are concatenated with a separator word that can't be marked, which makes their chains independent.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Prefix lengths of the stems used as word features; None means the whole word.
STEM_LENGTHS = (None, 3, 4, 5, 6, 7)

_WORDS_PER_BATCH = 2**18


def extract_stems(words: pa.Array) -> list[pa.Array]:
    return [
        words if length is None else pc.utf8_slice_codeunits(words, 0, length)
        for length in STEM_LENGTHS
    ]


def _forward_pass(odds: np.ndarray, coupling: float) -> np.ndarray:
    """Return the probability that each word is marked, given the words up to it.

    The chain is split into segments that are processed together as vectors. The first pass computes how each segment
    maps its incoming message to its outgoing one, which gives the exact incoming messages for the second pass.
    """
    segment_length = math.isqrt(len(odds)) // 2 + 1
    steps = (
        np.pad(odds, (0, -len(odds) % segment_length))
        .reshape(-1, segment_length)
        .T.copy()
    )
    clean, marked = np.eye(2)[:, :, None]
    for step in steps:
        clean, marked = clean + marked, step * (clean + coupling * marked)
        clean, marked = clean / clean[0], marked / clean[0]
    incoming, prob = [], 0.0
    for clean_0, clean_1, marked_0, marked_1 in zip(
        *np.broadcast_to(clean, marked.shape).tolist(), *marked.tolist()
    ):
        incoming.append(prob)
        marked_weight = marked_0 + (marked_1 - marked_0) * prob
        prob = marked_weight / (marked_weight + clean_0 + (clean_1 - clean_0) * prob)
    probs = np.array(incoming)
    for step in steps:
        step *= 1 + (coupling - 1) * probs
        probs = np.divide(step, 1 + step, out=step)
    return steps.T.ravel()[: len(odds)]


def forward_backward(
    odds: np.ndarray, offsets: np.ndarray, coupling: float
) -> tuple[np.ndarray, float, float]:
    """Return the per-word marginals, the expected number of adjacent marked pairs, and the log partition function.

    ``odds`` and ``coupling`` are the exponentiated unary and transition scores, and ``offsets`` delimits the texts.
    """
    chain = np.insert(odds, offsets, 0)
    forward = _forward_pass(chain, coupling)[:-2]
    backward = _forward_pass(chain[::-1], coupling)[::-1][2:]
    left_messages = 1 + (coupling - 1) * forward
    filtered_odds = chain[1:-1] * left_messages
    smoothed_odds = filtered_odds * (1 + (coupling - 1) * backward)
    marginals = smoothed_odds / (1 + smoothed_odds)
    expected_pairs = coupling * float((marginals * forward / left_messages).sum())
    separator_indices = offsets[1:-1] + np.arange(len(offsets) - 2)
    return (
        np.delete(marginals, separator_indices),
        expected_pairs,
        float(np.log1p(filtered_odds).sum()),
    )


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Run L-BFGS on a convex ``loss`` that returns its value, gradient and an estimate of the Hessian diagonal."""
    history, (value, gradient, hessian_diag) = [], loss(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction = direction / hessian_diag
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while True:
            if -(gradient @ direction) <= tolerance * (1 + abs(value)):
                return params
            trial = loss(params + direction)
            if trial[0] <= value + 1e-4 * (gradient @ direction):
                break
            direction = direction / 3
        history = [*history[-9:], (direction, trial[1] - gradient)]
        params, (value, gradient, hessian_diag) = params + direction, trial


def _batched_forward_backward(
    odds: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, coupling: float
) -> Iterator[tuple[np.ndarray, np.ndarray, float, float]]:
    """Yield the word ids and ``forward_backward`` results for each batch of texts. ``odds`` is indexed by word id."""
    batch_starts = np.unique(offsets[:-1] // _WORDS_PER_BATCH, return_index=True)[1]
    for start, stop in pairwise([*batch_starts, len(offsets) - 1]):
        batch = word_ids[offsets[start] : offsets[stop]]
        yield batch, *forward_backward(
            odds[batch], offsets[start : stop + 1] - offsets[start], coupling
        )


def _scores_to_odds(scores: np.ndarray | float) -> np.ndarray:
    return np.exp(np.clip(scores, -60, 60))


@dataclass(frozen=True)
class ChainCrf:
    """A CRF over the known stems of each length. ``weights`` has one per stem, then the bias and transition score."""

    features: list[pa.Array]
    weights: np.ndarray

    def _feature_pairs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as row indices into ``words`` and column indices into ``weights``."""
        rows, columns, offset = [], [], 0
        for stems, known_stems in zip(extract_stems(words), self.features):
            indices = pc.index_in(stems, known_stems).fill_null(-1).to_numpy()
            rows.append(np.flatnonzero(indices >= 0))
            columns.append(offset + indices[rows[-1]])
            offset += len(known_stems)
        return np.concatenate(rows), np.concatenate(columns)

    def marginals(self, words: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each word is marked, for the texts delimited by ``offsets``."""
        rows, columns = self._feature_pairs(words.dictionary)
        odds = _scores_to_odds(
            self.weights[-2]
            + np.bincount(rows, self.weights[columns], len(words.dictionary))
        )
        batches = _batched_forward_backward(
            odds, words.indices.to_numpy(), offsets, _scores_to_odds(self.weights[-1])
        )
        return np.concatenate([probs for _, probs, _, _ in batches])

    @classmethod
    def fit(
        cls,
        words: pa.DictionaryArray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.3,
    ) -> "ChainCrf":
        """Maximise the likelihood of boolean ``labels`` under a Gaussian prior. Features are stems of marked words."""
        word_ids = words.indices.to_numpy()
        vocab_size = len(words.dictionary)
        marked_counts = np.bincount(word_ids[labels], minlength=vocab_size)
        features = list(
            map(pc.unique, extract_stems(words.dictionary.filter(marked_counts > 0)))
        )
        initial_weights = np.zeros(sum(map(len, features)) + 2)
        rows, columns = cls(features, initial_weights)._feature_pairs(words.dictionary)
        chain_labels = np.insert(labels, offsets, False)

        def sum_by_feature(per_word: np.ndarray, n_pairs: float) -> np.ndarray:
            return np.append(
                np.bincount(columns, per_word[rows], len(initial_weights) - 2),
                [per_word.sum(), n_pairs],
            )

        observed = sum_by_feature(
            marked_counts, (chain_labels[1:] & chain_labels[:-1]).sum()
        )
        occurrences = np.maximum(np.bincount(word_ids, minlength=vocab_size), 1)

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            odds = _scores_to_odds(
                weights[-2] + np.bincount(rows, weights[columns], vocab_size)
            )
            coupling = _scores_to_odds(weights[-1])
            expected = np.zeros(vocab_size)
            expected_pairs = 0.0
            value = l2_penalty / 2 * (weights @ weights) - weights @ observed
            for batch, probs, n_pairs, log_z in _batched_forward_backward(
                odds, word_ids, offsets, coupling
            ):
                expected += np.bincount(batch, probs, vocab_size)
                expected_pairs = expected_pairs + n_pairs
                value = value + log_z
            gradient = (
                sum_by_feature(expected, expected_pairs)
                - observed
                + l2_penalty * weights
            )
            variances = sum_by_feature(
                expected * (1 - expected / occurrences), expected_pairs
            )
            return (
                value,
                gradient,
                l2_penalty + len(STEM_LENGTHS) * variances + np.abs(gradient),
            )

        initial_weights[-2] = -math.log(len(word_ids) + 2)
        return cls(features, minimise(loss, initial_weights))
