"""Forward and backward algorithms for a hidden Markov model, vectorized across the sequences in a task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from millweir.llm.texts import Ragged, sizes_to_offsets, ranges


@dataclass(frozen=True)
class _PackedSequences:
    """Sequences packed in time-major order, longest first, so the active sequences at each step are the first rows."""

    order: np.ndarray
    symbols: np.ndarray
    rows: np.ndarray
    spans: list[tuple[int, int]]

    @classmethod
    def of(cls, sequences: Ragged) -> _PackedSequences:
        lengths = sequences.sizes
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        rows = ranges(np.zeros_like(batch_sizes), batch_sizes)
        symbols = sequences.values[
            sequences.bounds[order][rows]
            + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        ]
        return cls(
            order,
            symbols.astype(np.intp),
            rows,
            list(pairwise(sizes_to_offsets(batch_sizes).tolist())),
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities or expected counts, stored in a single table with one column per state.

    Row 0 is the initial state distribution for a text, and row 1 is the same for later training segments. These are
    followed by one transition row per state, then one emission row per symbol.
    """

    table: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The two initial state rows."""
        return self.table[:2]

    @property
    def transitions(self) -> np.ndarray:
        """The transition matrix, indexed by ``[from_state, to_state]``."""
        return self.table[2 : 2 + self.table.shape[1]]

    @property
    def emissions(self) -> np.ndarray:
        """The emission matrix, indexed by ``[symbol, state]``."""
        return self.table[2 + self.table.shape[1] :]

    def normalised(self, emission_prior: np.ndarray) -> HiddenMarkovModel:
        """Run the M-step: normalize counts to probabilities, smoothing with pseudo-counts to avoid zeros."""
        state_counts = self.table[: 2 + self.table.shape[1]] + 1
        emissions = self.emissions + emission_prior[:, None]
        return HiddenMarkovModel(
            np.vstack(
                [
                    state_counts / state_counts.sum(axis=1, keepdims=True),
                    emissions / emissions.sum(axis=0),
                ]
            )
        )

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Compute the exact log10 likelihood of each non-empty sequence using the scaled forward algorithm."""
        packed = _PackedSequences.of(sequences)
        emissions = self.emissions
        transitions = self.transitions
        scales = np.empty(len(packed.symbols))
        ones = np.ones(self.table.shape[1])
        predicted = np.tile(self.starts[0], (len(packed.order), 1))
        for start, end in packed.spans:
            joint = emissions.take(packed.symbols[start:end], axis=0)
            joint *= predicted[: end - start]
            joint /= np.dot(joint, ones, out=scales[start:end])[:, None]
            predicted = joint.dot(transitions)
        return np.bincount(packed.order[packed.rows], np.log10(scales))

    def expected_counts(
        self, sequences: Ragged, segment_length: int
    ) -> HiddenMarkovModel:
        """Run the Baum-Welch E-step over all symbols of the non-empty sequences.

        Sequences are split into segments so that the number of time steps doesn't depend on the longest sequence.
        The transition between two segments is counted as a start in row 1.
        """
        segment_counts = -(-sequences.sizes // segment_length)
        segment_indices = ranges(np.zeros_like(segment_counts), segment_counts)
        segment_starts = (
            np.repeat(sequences.bounds[:-1], segment_counts)
            + segment_indices * segment_length
        )
        packed = _PackedSequences.of(
            Ragged(sequences.values, np.append(segment_starts, sequences.bounds[-1]))
        )
        start_rows = np.minimum(segment_indices, 1)[packed.order]

        model = HiddenMarkovModel(self.table.astype(np.float32))
        counts = HiddenMarkovModel(np.zeros(self.table.shape))
        state_probs, scales = model._forward(packed, start_rows)
        beta = np.ones((len(packed.order), self.table.shape[1]), np.float32)
        for (prev_start, _), (start, end) in reversed(list(pairwise(packed.spans))):
            batch_size = end - start
            state_probs[start:end] *= beta[:batch_size]
            weighted_beta = (
                model.emissions.take(packed.symbols[start:end], axis=0)
                * beta[:batch_size]
                / scales[start:end, None]
            )
            counts.transitions[:] += (
                state_probs[prev_start : prev_start + batch_size].T @ weighted_beta
            )
            beta[:batch_size] = weighted_beta @ model.transitions.T
        state_probs[: len(beta)] *= beta

        counts.transitions[:] *= self.transitions
        np.add.at(counts.starts, start_rows, state_probs[: len(beta)])
        for state in range(self.table.shape[1]):
            counts.emissions[:, state] = np.bincount(
                packed.symbols, state_probs[:, state], len(self.emissions)
            )
        return counts

    def _forward(
        self, packed: _PackedSequences, start_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distribution at each step and each symbol's probability given the preceding ones."""
        alpha = self.emissions.take(packed.symbols, axis=0)
        scales = np.empty(len(alpha), alpha.dtype)
        ones = np.ones(alpha.shape[1], alpha.dtype)
        predicted = self.starts[start_rows]
        for start, end in packed.spans:
            joint = alpha[start:end]
            joint *= predicted[: end - start]
            joint /= np.dot(joint, ones, out=scales[start:end])[:, None]
            predicted = joint @ self.transitions
        return alpha, scales
