"""Find high-scoring segments of a sequence and estimate their statistical significance."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from findling.llm.arrays import lengths_to_offsets

# Fraction of top scores treated as right-censored during fitting, because they may come from
# mislabelled examples.
_DISTRUSTED = 0.03
_RATES = np.geomspace(0.2, 20, 200)

# Minimum number of distinct scores needed to fit the decay rate. Below it, only scale is estimated.
_FEWEST_SCORES = 10


@dataclass(frozen=True)
class Segments:
    """Parallel arrays of each segment's sequence index, global first and last index, and score."""

    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


def maximal_segments(scores: np.ndarray, lengths: np.ndarray) -> Segments:
    """Find all maximal scoring segments of concatenated sequences in linear time (Ruzzo-Tompa).

    Scores are integers, so prefix sums are exact and earlier sequences cannot affect a segment.
    """
    prefix_sums = lengths_to_offsets(scores)
    positive = np.flatnonzero(scores > 0)
    seq_ids = np.searchsorted(lengths_to_offsets(lengths), positive, "right") - 1
    # Each entry holds a segment's sequence id, first and last index, prefix sums before and after
    # it, and a pointer to the nearest earlier entry with a lower starting prefix sum.
    stack: list[tuple[int, int, int, int, int, int]] = []
    candidates = np.column_stack(
        [seq_ids, positive, prefix_sums[positive], prefix_sums[positive + 1]]
    )
    for seq_id, last, start_sum, end_sum in candidates.tolist():
        first, pointer = last, len(stack) - 1
        while pointer >= 0 and stack[pointer][0] == seq_id:
            _, prev_first, _, prev_start_sum, prev_end_sum, prev_pointer = stack[
                pointer
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                first, start_sum = prev_first, prev_start_sum
                del stack[pointer:]
            pointer = prev_pointer
        stack.append((seq_id, first, last, start_sum, end_sum, pointer))
    seq_ids, firsts, lasts, start_sums, end_sums, _ = (
        np.array(stack, np.int64).reshape(-1, 6).T
    )
    return Segments(seq_ids, firsts, lasts, end_sums - start_sums)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Karlin-Altschul (1990) null model, in which the maximum segment score is Gumbel distributed.

    A random sequence of length n has an expected ``scale * n * exp(-rate * s)`` segments scoring
    at least s.
    """

    rate: float = 1.0
    scale: float = 0.01

    @classmethod
    def fit(cls, max_scores: np.ndarray, lengths: np.ndarray) -> Self:
        """Fit by maximum likelihood to background sequences' top scores (0 if no segment)."""
        max_scores, lengths = max_scores[lengths > 0], lengths[lengths > 0]
        if len(np.unique(max_scores[max_scores > 0])) < _FEWEST_SCORES:
            return cls(scale=(np.count_nonzero(max_scores) + 1) / (lengths.sum() + 1))
        cutoff = np.quantile(max_scores[max_scores > 0], 1 - _DISTRUSTED)
        observed = (max_scores > 0) & (max_scores <= cutoff)
        censored = max_scores > cutoff

        def evaluate_rate(rate: float) -> tuple[float, float, float]:
            expected = lengths * np.exp(-rate * np.minimum(max_scores, cutoff))
            scale = np.count_nonzero(max_scores) / expected[~censored].sum()
            observed_loglik = (
                np.log(rate * scale * lengths[observed]).sum()
                - rate * max_scores[observed].sum()
            )
            censored_loglik = np.log(
                -np.expm1(-scale * expected[censored]) + 1e-300
            ).sum()
            return observed_loglik + censored_loglik, rate, scale

        _, rate, scale = max(map(evaluate_rate, _RATES))
        return cls(float(rate), float(scale))

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (expected count of chance segments) for each score."""
        return self.rate * scores - np.log(self.scale * np.maximum(lengths, 1))
