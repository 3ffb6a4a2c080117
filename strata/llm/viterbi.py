"""Batched Viterbi decoding with a constant penalty for label transitions."""

from __future__ import annotations

import numpy as np

_LANE_STEPS = 128


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start steps (ascending) and labels of the single-label spans on each sequence's Viterbi path.

    ``scores`` holds an integer per step and label, and sequence ``i`` covers the steps from ``offsets[i]`` up to
    ``offsets[i + 1]``. The path maximizes the total score minus ``penalty`` per label change. Ties favour the current
    label, then the lowest label.
    """
    n_steps = len(scores)
    is_start = np.zeros(n_steps + 1, bool)
    is_start[offsets] = True
    path_scores = _forward_pass(scores, np.where(is_start[:-1], 0, -penalty))

    # Backpointers: for each step and label, the step at which the best path switched to that label.
    is_transition = np.roll(path_scores < -penalty, 1, axis=0) | is_start[:-1, None]
    backpointers = np.maximum.accumulate(
        is_transition * np.arange(n_steps, dtype=np.int32)[:, None], axis=0
    )

    label_at = np.full(n_steps, -1)
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    while len(ends):
        labels = path_scores[ends].argmax(axis=1)
        starts = backpointers[ends, labels]
        label_at[starts] = labels
        ends = starts[~is_start[starts]] - 1
    starts = np.flatnonzero(label_at >= 0)
    return starts, label_at[starts]


def _forward_pass(scores: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    """Return the best path score for each step and label, relative to the best score at that step.

    To amortize the per-step NumPy overhead, steps are split into lanes that run in parallel from a guessed state. Each
    lane is then rerun from the previous lane's actual final state until it converges. Convergence is fast because a path
    never trails the best by more than the penalty (Maleki, Musuvathi and Mytkowicz, 2014). The result is exact.
    """
    n_steps, n_labels = scores.shape
    n_lanes = -(-n_steps // _LANE_STEPS)

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.pad(
            values.astype(np.int32), ((0, n_lanes * _LANE_STEPS - n_steps), (0, 0))
        )
        return np.ascontiguousarray(
            padded.reshape(n_lanes, _LANE_STEPS, values.shape[1]).transpose(1, 2, 0)
        )

    scores = split_into_lanes(scores)
    lower_bounds = split_into_lanes(lower_bounds[:, None])
    # Relative scores are never positive, so initializing to 1 forces a full first pass over every lane.
    path_scores = np.ones_like(scores)
    lanes = np.arange(n_lanes)
    while len(lanes):
        current = path_scores[-1].take(lanes - 1, axis=1)
        for step in range(_LANE_STEPS):
            current = np.maximum(
                current, lower_bounds[step].take(lanes, axis=1)
            ) + scores[step].take(lanes, axis=1)
            current -= current.max(axis=0)
            changed = (current != path_scores[step].take(lanes, axis=1)).any(axis=0)
            lanes = lanes[changed]
            current = current.compress(changed, axis=1)
            if not len(lanes):
                break
            path_scores[step][:, lanes] = current
        lanes = lanes[lanes < n_lanes - 1] + 1
    return path_scores.transpose(2, 0, 1).reshape(-1, n_labels)[:n_steps]
