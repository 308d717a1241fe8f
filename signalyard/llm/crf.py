"""A binary linear-chain conditional random field (CRF) over word sequences.

A tag sequence y has the unnormalized probability
exp(sum of emissions[t] * y[t] + coupling * sum of y[t - 1] * y[t]). A word's emission score sums
the weights of its hashed features: the word itself, its prefixes and suffixes, and adjacent words.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from signalyard.llm.words import TokenizedTexts, hash_spans, splitmix64_mix

_SLOTS = 1 << 21
_PREFIXES, _SUFFIXES = range(3, 9), range(3, 5)
# Rows of `_compute_feature_slots` for a word's previous-word and next-word context features.
_AS_PREVIOUS, _AS_NEXT = -2, -1
_MAX_EVIDENCE = 25.0


@dataclass(frozen=True)
class CrfTagger:
    """A sparse CRF model. `weights` align with the feature `slots`; all other weights are zero."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of a positive tag, given its full text."""
        dense_weights = np.zeros(_SLOTS, np.float32)
        dense_weights[self.slots] = self.weights
        vocab_indices, word_ids = words.vocabulary()
        has_prev = _has_predecessor(words)
        emissions = (
            _compute_emission_scores(
                dense_weights[_compute_feature_slots(words, vocab_indices)],
                word_ids,
                has_prev,
            )
            + self.bias
        )
        return forward_backward(emissions, has_prev, self.coupling)[0]


def forward_backward(
    emissions: np.ndarray, has_prev: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return tag marginals, pairwise marginals with the previous tag, and the log partition function.

    The input is a concatenation of sequences; `has_prev` is false at the start of each one.
    """
    if not len(emissions):
        return emissions, emissions, 0.0
    odds = np.exp(np.clip(emissions, -_MAX_EVIDENCE, _MAX_EVIDENCE))
    transitions = np.where(has_prev, math.exp(coupling), 1.0)
    next_transitions = np.roll(transitions, -1)
    prev_probs = np.roll(_forward_pass(odds, transitions), 1)
    next_probs = np.roll(_forward_pass(odds[::-1], next_transitions[::-1])[::-1], -1)
    forward_msg = 1 + (transitions - 1) * prev_probs
    backward_msg = 1 + (next_transitions - 1) * next_probs
    marginals = 1 - 1 / (1 + odds * forward_msg * backward_msg)
    pair_marginals = has_prev * marginals * transitions * prev_probs / forward_msg
    return marginals, pair_marginals, float(np.log1p(odds * forward_msg).sum())


def train_tagger(
    words: TokenizedTexts, tags: np.ndarray, l2_penalty: float = 0.2
) -> CrfTagger:
    """Maximise the log-likelihood of `tags` minus `l2_penalty` times half the squared weights."""
    vocab_indices, word_ids = words.vocabulary()
    has_prev = _has_predecessor(words)
    features = _compute_feature_slots(words, vocab_indices)
    slots, slot_indices = np.unique(features.ravel(), return_inverse=True)
    observed_pairs = float((tags & np.roll(tags, 1) & has_prev).sum())

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[:-2], params[-2:]
        emissions = (
            _compute_emission_scores(
                weights[slot_indices].reshape(features.shape), word_ids, has_prev
            )
            + bias
        )
        emissions = np.clip(emissions, -_MAX_EVIDENCE, _MAX_EVIDENCE)
        marginals, pair_marginals, log_partition = forward_backward(
            emissions, has_prev, np.clip(coupling, -20, 20)
        )
        errors = marginals - tags
        feature_grads = np.empty(features.shape)
        feature_grads[:] = np.bincount(word_ids, errors)
        feature_grads[_AS_PREVIOUS] = np.bincount(
            word_ids, np.roll(errors * has_prev, -1)
        )
        feature_grads[_AS_NEXT] = np.bincount(word_ids, np.roll(errors, 1) * has_prev)
        gradient = np.append(
            np.bincount(slot_indices, feature_grads.ravel()),
            [errors.sum(), pair_marginals.sum() - observed_pairs],
        )
        nll = (
            log_partition
            - emissions @ tags
            - np.clip(coupling, -20, 20) * observed_pairs
        )
        return nll + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    params = minimise(loss, np.zeros(len(slots) + 2))
    return CrfTagger(
        slots.astype(np.int32), params[:-2].astype(np.float32), *params[-2:]
    )


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex `loss` returning (value, gradient)."""
    point, (value, gradient) = start, loss(start)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        slope = gradient @ direction
        if slope > -1e-9 * max(abs(value), 1):
            break
        step_size = 1.0
        while (trial := loss(point + step_size * direction))[
            0
        ] > value + 1e-4 * step_size * slope:
            step_size /= 2
            if step_size < 1e-8:
                return point
        step = step_size * direction
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history = [*history[-4:], (step, grad_diff)]
        point, (value, gradient) = point + step, trial
    return point


def _has_predecessor(words: TokenizedTexts) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) == 0


def _compute_feature_slots(words: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
    """Return hashed feature slots, with one row per feature type and one column per selected word."""
    starts = words.starts[indices]
    lengths = words.lengths[indices]
    word_hashes = words.hashes[indices]
    prefixes = [
        hash_spans(words.codes, starts, np.minimum(lengths, n)) for n in _PREFIXES
    ]
    suffixes = [
        hash_spans(
            words.codes,
            starts + lengths - np.minimum(lengths, n),
            np.minimum(lengths, n),
        )
        for n in _SUFFIXES
    ]
    hashes = np.array([word_hashes, *prefixes, *suffixes, word_hashes, word_hashes])
    feature_types = np.arange(len(hashes), dtype=np.uint64)[:, None]
    return (splitmix64_mix(hashes + feature_types) % np.uint64(_SLOTS)).astype(np.intp)


def _compute_emission_scores(
    weights: np.ndarray, word_ids: np.ndarray, has_prev: np.ndarray
) -> np.ndarray:
    word_scores = weights[:_AS_PREVIOUS].sum(axis=0, dtype=float)[word_ids]
    prev_scores = np.roll(weights[_AS_PREVIOUS][word_ids], 1) * has_prev
    next_scores = np.roll(weights[_AS_NEXT][word_ids] * has_prev, -1)
    return word_scores + prev_scores + next_scores


def _forward_pass(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each word's probability of a positive tag, given the words up to and including it.

    To vectorize the recurrence, the sequence is split into blocks that are processed in parallel
    for both possible incoming tags. A short sequential pass over the blocks then combines the two
    cases. The result is exact.
    """
    num_words = len(odds)
    block_size = math.isqrt(num_words - 1) + 1
    odds, transitions = (
        np.resize(values, (block_size, block_size)).T.copy()
        for values in (odds, transitions)
    )
    neg, pos = np.eye(2)[:, :, None] * np.ones(block_size)
    neg_alphas, pos_alphas = np.empty((2, block_size, 2, block_size))
    for step in range(block_size):
        neg, pos = neg + pos, odds[step] * (neg + transitions[step] * pos)
        scale = (neg + pos).sum(axis=0)
        neg_alphas[step], pos_alphas[step] = neg, pos = neg / scale, pos / scale
    incoming_probs, prob = np.empty(block_size), 0.0
    for block, (neg_0, neg_1, pos_0, pos_1) in enumerate(
        np.vstack([neg, pos]).T.tolist()
    ):
        incoming_probs[block] = prob
        pos_weight = (1 - prob) * pos_0 + prob * pos_1
        prob = pos_weight / (pos_weight + (1 - prob) * neg_0 + prob * neg_1)
    neg, pos = (
        alphas[:, 0] * (1 - incoming_probs) + alphas[:, 1] * incoming_probs
        for alphas in (neg_alphas, pos_alphas)
    )
    return (pos / (pos + neg)).T.ravel()[:num_words]
