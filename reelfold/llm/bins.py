"""Best-fit decreasing bin packing within a partition, and lower bounds on the bin count."""

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, assigning items longest first to the fullest bin they fit in."""
    bin_ids = np.empty(len(lengths), np.int64)
    num_bins = 0
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bin_ids[item_index] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the number of bins required by any packing.

    `counts[n]` is the number of items of length n, for n up to the bin capacity.

    A dual-feasible function maps lengths so that items which fit together still do. The sum of the
    mapped lengths therefore also bounds the bin count. This takes the best of all compositions of
    two families from Fekete and Schepers, "New classes of fast lower bounds for bin packing
    problems" (2001): rounding items within a margin of empty or full, and rounding down to k steps.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    margins = np.arange(capacity // 2 + 1)
    length_maps = [lengths]
    for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        steps, remainder = np.divmod(lengths * (k + 1), capacity)
        length_maps.append(np.where(remainder == 0, steps * k, steps * (k + 1)))
    num_longer = counts.sum() - np.cumsum(counts)
    bound = 0
    for mapped in length_maps:
        prefix_sums = np.cumulative_sum(mapped * counts, include_initial=True)
        mid_sums = prefix_sums[capacity - margins + 1] - prefix_sums[margins]
        bound = max(
            bound,
            int((num_longer[capacity - margins] - (-mid_sums // mapped[-1])).max()),
        )
    return bound
