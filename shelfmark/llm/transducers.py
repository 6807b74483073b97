"""Composable deterministic weighted transducers that emit one symbol per input symbol."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from shelfmark.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_CHUNK_LENGTH = 256

TransitionFn = Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``step(state, symbol)`` returns the next state, output and arc weight."""

    start: Hashable
    step: TransitionFn

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. Weights multiply."""

        def step(states: tuple, symbol: Hashable) -> tuple[tuple, Hashable, float]:
            left_state, intermediate, left_weight = self.step(states[0], symbol)
            right_state, output, right_weight = other.step(states[1], intermediate)
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer((self.start, other.start), step)


def compose(*transducers: Transducer) -> Transducer:
    return reduce(Transducer.then, transducers)


@dataclass(frozen=True)
class ArcTable:
    """Transition table of reachable arcs, indexed by state and input symbol. Starts in state 0."""

    next_state: np.ndarray
    written: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls,
        transducer: Transducer,
        inputs: Sequence[Hashable],
        outputs: Sequence[Hashable],
    ) -> "ArcTable":
        """Compile a transducer, encoding symbols by their index in ``inputs`` and ``outputs``.

        Output symbols missing from ``outputs`` are encoded as -1.
        """
        states, arcs = [transducer.start], []
        for state in states:
            for symbol in inputs:
                next_state, output, weight = transducer.step(state, symbol)
                if next_state not in states:
                    states.append(next_state)
                output_id = outputs.index(output) if output in outputs else -1
                arcs.append((states.index(next_state), output_id, weight))
        return cls(
            *[np.reshape(column, (len(states), len(inputs))) for column in zip(*arcs)]
        )

    def run(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output and weight for each symbol in a batch of sequences.

        Sequences are split into short chunks that are processed together in vectorized steps.
        Each non-final chunk is first run from every state to resolve the next chunk's start state.
        """
        offsets = lengths_to_offsets(lengths)
        chunk_counts = -(-lengths // _CHUNK_LENGTH)
        sequence_idx = parent_indices(chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        starts = offsets[sequence_idx] + chunk_idx * _CHUNK_LENGTH
        ends = np.minimum(starts + _CHUNK_LENGTH, offsets[sequence_idx + 1])

        states = np.zeros(len(symbols), np.int64)
        continuation_starts = starts[chunk_idx > 0]
        if len(continuation_starts):
            state_maps = np.tile(
                np.arange(len(self.next_state)), (len(continuation_starts), 1)
            )
            for lag in range(_CHUNK_LENGTH, 0, -1):
                state_maps = self.next_state[
                    state_maps, symbols[continuation_starts - lag, None]
                ]
            for start, state_map in zip(continuation_starts, state_maps):
                states[start] = state_map[states[start - _CHUNK_LENGTH]]

        positions = starts
        while (has_next := positions + 1 < ends).any():
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states[positions] = self.next_state[
                states[positions - 1], symbols[positions - 1]
            ]
        return self.written[states, symbols], self.weight[states, symbols]
