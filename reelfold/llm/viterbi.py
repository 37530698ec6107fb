"""Batched Viterbi decoding with a constant penalty for each label change."""

import numpy as np

from reelfold.llm.arrays import offsets_of, concat_ranges


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus `penalty` per label change.

    `scores` has one row per element and one column per label. Sequences are decoded in lockstep,
    longest first, so those still active at each step are contiguous. Ties keep the current label.
    """
    lengths = np.diff(offsets)
    length_order = np.argsort(-lengths)
    batch_sizes = np.searchsorted(
        -lengths[length_order], -np.arange(lengths.max(initial=0))
    )
    time_major_indices = offsets[length_order][
        concat_ranges(0, batch_sizes)
    ] + np.arange(len(batch_sizes)).repeat(batch_sizes)
    steps = list(zip(offsets_of(batch_sizes).tolist(), batch_sizes.tolist()))

    # Score of the best path ending in each label, relative to the best path at that step.
    trellis = np.ascontiguousarray(scores.take(time_major_indices, axis=0).T)
    prev_scores = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for start, count in steps:
        step_scores = trellis[:, start : start + count]
        step_scores += np.maximum(prev_scores[:, :count], -penalty)
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = step_scores

    labels = trellis.argmax(axis=0)
    is_self_transition = trellis >= -penalty
    sequence_indices = np.arange(len(lengths))
    for (start, _), (next_start, count) in zip(steps[-2::-1], steps[:0:-1]):
        next_labels = labels[next_start : next_start + count]
        keeps_label = is_self_transition[:, start:][
            next_labels, sequence_indices[:count]
        ]
        np.copyto(labels[start : start + count], next_labels, where=keeps_label)
    paths = np.empty_like(labels)
    paths[time_major_indices] = labels
    return paths
