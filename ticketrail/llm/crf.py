"""Batched forward-backward algorithm for linear-chain conditional random fields."""

from typing import NamedTuple

import numpy as np

from ticketrail.llm.words import lengths_to_offsets


class Posterior(NamedTuple):
    """Marginal label probabilities per position, and expected transition counts summed over all sequences."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Compute the exact posterior of the sequences delimited by ``offsets``.

    ``scores`` has one row of log potentials per position, and ``transitions[a, b]`` is the log potential of label ``b``
    following ``a``. Positions are packed in time-major order, so step ``t`` of all sequences is one matrix product.
    """
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    batch_sizes = np.bincount(time_steps, minlength=1)
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = step_offsets[time_steps] + np.repeat(length_ranks, lengths)
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
        )
    )

    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_potentials = np.exp(transitions - transitions.max(), dtype=scores.dtype)
    ones = np.ones((len(transition_potentials), 1), scores.dtype)

    forward = emissions.copy()
    for prev_start, start, count in steps:
        unnormalized = (
            forward[prev_start : prev_start + count] @ transition_potentials
        ) * emissions[start : start + count]
        forward[start : start + count] = unnormalized / (unnormalized @ ones)
    backward = np.ones_like(scores)
    next_messages = np.zeros_like(scores)
    for prev_start, start, count in reversed(steps):
        message = backward[start : start + count] * emissions[start : start + count]
        next_messages[prev_start : prev_start + count] = message = message / (
            message @ ones
        )
        backward[prev_start : prev_start + count] = message @ transition_potentials.T

    forward /= (forward * backward) @ ones
    return Posterior(
        (forward * backward)[packed_indices],
        transition_potentials * (forward.T @ next_messages),
    )
