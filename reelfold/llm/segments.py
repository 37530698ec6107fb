"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from math import log

import numpy as np


def find_maximal_segments(
    cumulative_scores: Iterable[tuple[float, float]],
) -> list[tuple[int, int, float]]:
    """Return (first, last, score) for each segment that extending or trimming cannot improve.

    `cumulative_scores` holds the running total before and after each positive score, and the
    returned indices refer to those pairs. Implements Ruzzo and Tompa, "A linear time algorithm for
    finding all maximal scoring subsequences" (1999).
    """
    starts = []
    start_sums = []
    end_sums = []
    prev_lower = []
    count = 0
    for count, (start_sum, end_sum) in enumerate(cumulative_scores, 1):
        start, j = count - 1, len(start_sums) - 1
        while j >= 0:
            if start_sums[j] >= start_sum:
                j = prev_lower[j]
            elif end_sums[j] < end_sum:
                start, start_sum = starts[j], start_sums[j]
                merge_idx, j = j, prev_lower[j]
                del (
                    starts[merge_idx:],
                    start_sums[merge_idx:],
                    end_sums[merge_idx:],
                    prev_lower[merge_idx:],
                )
            else:
                break
        starts.append(start)
        start_sums.append(start_sum)
        end_sums.append(end_sum)
        prev_lower.append(j)
    ends = [*starts[1:], count]
    return [
        (start, end - 1, end_sum - start_sum)
        for start, end, start_sum, end_sum in zip(starts, ends, start_sums, end_sums)
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Extreme value model of segment scores under the null hypothesis.

    In `n` tokens, about `rate * n * exp(-decay * s)` segments are expected to score at least `s` by
    chance. The maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    decay: float
    log_rate: float

    @classmethod
    def fit(cls, scores: np.ndarray, num_tokens: int) -> "ExtremeValues":
        """Fit the model to segment scores from `num_tokens` tokens of non-toxic text.

        Uses the excess of the scores over their median. True log-odds scores have a decay of 1,
        which serves as the prior when there are few segments.
        """
        threshold = float(np.median(scores)) if len(scores) else 0.0
        excess = scores[scores >= threshold] - threshold
        decay = (len(excess) + 10) / (float(excess.sum()) + 10)
        return cls(decay, log((len(excess) + 1) / (num_tokens + 1)) + decay * threshold)

    def surprise(self, scores: np.ndarray, num_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log of the E-value (expected count of such segments by chance)."""
        return self.decay * scores - self.log_rate - np.log(num_tokens)

    def p_value(self, scores: np.ndarray, num_tokens: np.ndarray) -> np.ndarray:
        return -np.expm1(-np.exp(-self.surprise(scores, num_tokens).clip(-50)))
