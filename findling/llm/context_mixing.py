"""Bit-level text prediction with logistic context mixing (based on Mahoney, 2005).

The model operates on windows: four context bytes and the following byte, packed into a
little-endian integer. Identical windows have the same probability, so each is evaluated only once.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from findling.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs
from findling.llm.words import WordSpans

CONTEXT_BYTES = 4
WINDOW_BITS = 8 * (CONTEXT_BYTES + 1)

# One predictor per context order (0 to 4 bytes). The mixer takes two inputs from each, plus a bias.
_ORDERS = CONTEXT_BYTES + 1
NUM_INPUTS = 2 * _ORDERS + 1

# The gate is selected by the bit position and the bucketed count of the highest-order context.
_CONTEXT_COUNT_THRESHOLDS = np.array([0.5, 2.5, 10.5, 100.5], np.float32)
NUM_GATES = 8 * (len(_CONTEXT_COUNT_THRESHOLDS) + 1)

# The calibration map has one cell per combination of bit prefix and mixed log-odds bin.
_LOG_ODDS_LIMIT = 12
_LOG_ODDS_BINS = 2 * _LOG_ODDS_LIMIT + 1
CALIBRATION_CELLS = 256 * _LOG_ODDS_BINS

# A line counts how often each nibble followed one context. A count table is an array of lines.
LINE_SLOTS = 16
LINE_DTYPE = np.dtype([("line", np.int64), ("counts", np.float32, LINE_SLOTS)])

_COUNT_PRIOR = np.float32(0.2)
_REGULARIZATION = 20.0
_WINDOWS_PER_STEP = 4096
_TRAINING_PASSES = 3
_INITIAL_WEIGHTS = np.array([0.0] * _ORDERS + [1 / _ORDERS] * _ORDERS + [0.0])


def extract_byte_windows(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte windows of all texts and the number of windows per text.

    Each text is encoded as its words, each followed by a space, plus a terminating line feed. A
    token sequence therefore has exactly one encoding, and its probability is that of those bytes.
    """
    window_counts = sum_runs(words.lengths + 1, words.counts) + 1
    text_offsets = lengths_to_offsets(window_counts + CONTEXT_BYTES)
    text_bytes = words.data.copy()
    text_bytes[words.starts + words.lengths] = ord(" ")
    text_bytes = text_bytes[concat_ranges(words.starts, words.lengths + 1)]
    pad_positions = np.repeat(lengths_to_offsets(window_counts - 1), CONTEXT_BYTES + 1)[
        1:
    ]
    stream = np.append(
        np.insert(text_bytes, pad_positions, ord("\n")), np.zeros(8, np.uint8)
    )
    packed = np.ndarray(text_offsets[-1], "<u8", stream, strides=(1,))
    return (
        packed[concat_ranges(text_offsets[:-1], window_counts)]
        & np.uint64((1 << WINDOW_BITS) - 1),
        window_counts,
    )


def compute_line_keys(windows: np.ndarray) -> np.ndarray:
    """Return a collision-free line key for each window, last-byte nibble and context order."""
    orders = np.arange(_ORDERS)
    context = windows.view(np.int64) & ((1 << 8 * CONTEXT_BYTES) - 1)
    context_keys = (context[:, None] >> 8 * (CONTEXT_BYTES - orders)) * _ORDERS + orders
    nibble_prefixes = (last_byte_nibbles(windows)[:, :1] + 1) * np.arange(2)
    return context_keys[:, None] * (LINE_SLOTS + 1) + nibble_prefixes[..., None]


def last_byte_nibbles(windows: np.ndarray) -> np.ndarray:
    """Return the high and low nibbles of each window's last byte."""
    return np.column_stack(
        np.divmod(windows.view(np.int64) >> 8 * CONTEXT_BYTES, LINE_SLOTS)
    )


class PredictorTable:
    """A lookup table of the zero and one counts at each node of each line's binary tree."""

    def __init__(self, table: np.ndarray):
        self._index = pd.Index(table["line"].copy())
        # The last line stays empty, so contexts missing from the table get zero counts.
        node_counts = np.zeros((len(table) + 1, LINE_SLOTS, 2), np.float32)
        child_counts = table["counts"]
        for width in (8, 4, 2, 1):
            level = node_counts[:-1, width : 2 * width]
            level[:] = child_counts.reshape(-1, width, 2)
            child_counts = level[..., 0] + level[..., 1]
        self._counts = node_counts.reshape(-1, 2)

    def cover(self, windows: np.ndarray) -> np.ndarray:
        """Return a mask of windows whose rarest line (highest order, low nibble) is present."""
        return self._index.get_indexer(compute_line_keys(windows)[:, -1, -1]) >= 0

    def counts(self, windows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each bit (identified by its node) and each order."""
        line_indices = self._index.get_indexer(
            compute_line_keys(windows).ravel()
        ).reshape(-1, _ORDERS)
        leading_bits = np.array([1, 2, 4, 8], np.int32)
        nibble_nodes = nodes.reshape(-1, 4) & (leading_bits - 1) | leading_bits
        slots = LINE_SLOTS * line_indices[:, None] + nibble_nodes[..., None]
        return self._counts.take(slots.reshape(-1, _ORDERS), axis=0)


@dataclass(frozen=True)
class TrainingStats:
    """Statistics accumulated by online training. Results of several learners merge by addition.

    For each gate, this stores the Hessian of the loss with respect to the weights, and its product
    with the optimal weights. For each calibration cell, it stores the summed error and curvature.
    """

    numbers: np.ndarray

    SIZE = NUM_GATES * NUM_INPUTS * (NUM_INPUTS + 1) + 2 * CALIBRATION_CELLS

    @property
    def mixer(self) -> np.ndarray:
        return self.numbers[2 * CALIBRATION_CELLS :].reshape(
            NUM_GATES, NUM_INPUTS, NUM_INPUTS + 1
        )

    @property
    def cells(self) -> np.ndarray:
        return self.numbers[: 2 * CALIBRATION_CELLS].reshape(2, CALIBRATION_CELLS)

    def weights(self) -> np.ndarray:
        hessian = self.mixer[..., :-1] + _REGULARIZATION * np.eye(NUM_INPUTS)
        rhs = self.mixer[..., -1:] + _REGULARIZATION * _INITIAL_WEIGHTS[:, None]
        return np.linalg.solve(hessian, rhs)[..., 0].astype(np.float32)

    def corrections(self) -> np.ndarray:
        errors, curvature = self.cells
        return np.clip(errors / (curvature + _REGULARIZATION), -1, 1).astype(np.float32)


def train_online(
    table: np.ndarray, windows: np.ndarray, occurrences: np.ndarray
) -> TrainingStats:
    """Train the mixer on mini-batches of windows, taking a Newton step after each batch.

    Each window's own occurrence is subtracted from the counts (leave-one-out), so the mixer learns
    how to weight each predictor on unseen text. Early steps start from poor weights, so training
    runs several passes, each gradually replacing the statistics of the previous one.
    """
    stats = TrainingStats(np.zeros(TrainingStats.SIZE))
    predictors = PredictorTable(table)
    for _ in range(_TRAINING_PASSES):
        stats = _run_training_pass(predictors, windows, occurrences, stats)
    return stats


def _run_training_pass(
    predictors: PredictorTable,
    windows: np.ndarray,
    occurrences: np.ndarray,
    prev_stats: TrainingStats,
) -> TrainingStats:
    stats = TrainingStats(np.zeros(TrainingStats.SIZE))
    for start in range(0, len(windows), _WINDOWS_PER_STEP):
        batch = slice(start, start + _WINDOWS_PER_STEP)
        decayed_stats = prev_stats.numbers * (1 - start / len(windows))
        weights = TrainingStats(stats.numbers + decayed_stats).weights()
        bits, inputs, gates, nodes = _compute_bit_predictions(
            predictors, windows[batch], leave_out=True
        )
        raw_log_odds = np.einsum("ij,ij->i", inputs, weights[gates]).astype(np.float64)
        log_odds = raw_log_odds.clip(-_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT)
        prob = 1 / (1 + np.exp(-log_odds))
        sample_weight = np.repeat(occurrences[batch], 8)
        error = sample_weight * (bits - prob)
        # Floor the curvature: it is near zero for confident errors, so Newton would overshoot.
        curvature = np.maximum(sample_weight * prob * (1 - prob), np.abs(error) / 4)

        cells = _cells(nodes, log_odds)
        stats.cells[:] += [
            np.bincount(cells, values, CALIBRATION_CELLS)
            for values in (error, curvature)
        ]
        newton_terms = np.column_stack(
            [curvature[:, None] * inputs, curvature * raw_log_odds + error]
        )
        for gate in np.unique(gates):
            stats.mixer[gate] += inputs[gates == gate].T @ newton_terms[gates == gate]
    return stats


@dataclass(frozen=True)
class ContextMixer:
    """A trained model: predictor counts, per-gate mixer weights and the calibration map."""

    table: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    @cached_property
    def predictors(self) -> PredictorTable:
        return PredictorTable(self.table)

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Return the cost, in bits, of encoding the last byte of each window."""
        costs = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            bits, inputs, gates, nodes = _compute_bit_predictions(
                self.predictors, windows[batch]
            )
            log_odds = np.einsum("ij,ij->i", inputs, self.weights.take(gates, axis=0))
            log_odds = log_odds.clip(-_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT)
            log_odds += self.corrections[_cells(nodes, log_odds)]
            log_loss = np.log1p(np.exp(np.where(bits, -log_odds, log_odds)))
            costs[batch] = log_loss.reshape(-1, 8).sum(
                axis=1, dtype=np.float64
            ) / np.log(2)
        return costs


def _bits(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each last byte's eight bits and their nodes (a leading 1, then the preceding bits)."""
    leaf_nodes = (windows >> 8 * CONTEXT_BYTES).astype(np.int32)[:, None] + 256
    prefixes = leaf_nodes >> np.arange(7, -1, -1, dtype=np.int32)
    return prefixes & 1, prefixes >> 1


def _compute_bit_predictions(
    predictors: PredictorTable, windows: np.ndarray, leave_out: bool = False
):
    """Return the value, mixer inputs, gate and node for each bit of each window's last byte."""
    bits, nodes = (values.ravel() for values in _bits(windows))
    counts = predictors.counts(windows, nodes)
    zeros = counts[..., 0].copy()
    ones = counts[..., 1].copy()
    if leave_out:
        zeros -= (1 - bits)[:, None]
        ones -= bits[:, None]
    totals = zeros + ones
    log_odds = np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR))
    bias = np.ones((len(bits), 1), np.float32)
    inputs = np.concatenate([log_odds / (1 + totals / 4), log_odds, bias], axis=1)
    count_bucket = sum(
        (totals[:, -1] > threshold).view(np.uint8)
        for threshold in _CONTEXT_COUNT_THRESHOLDS
    )
    return bits, inputs, 8 * count_bucket + np.arange(len(bits)) % 8, nodes


def _cells(nodes: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    return nodes * _LOG_ODDS_BINS + np.rint(log_odds).astype(np.int32) + _LOG_ODDS_LIMIT
