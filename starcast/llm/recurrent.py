"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

# Special non-byte token that resets the hidden state, separating two texts in one stream.
BOUNDARY_TOKEN = 256
# A stream is split into up to this many parallel lanes. Each estimates its initial state from the preceding bytes.
LANES = 768
WARM_UP = 256
# Probabilities are sum-pooled over cells of this many tokens as soon as they are computed.
CELL_SIZE = 32
# Lower bound on gate activations and upper bound on the spectral norm of the recurrent matrices. These make the state
# decay instead of locking on to a text's first language, so nearly all initial state estimates are correct.
MIN_GATE = 0.125
MAX_GAIN = 0.5
# An estimate is accepted if every unit is within this tolerance of the true state (a few float32 rounding errors).
_STATE_TOLERANCE = 1e-6
# Slices that order a sequence for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class ByteTagger:
    """Bidirectional GRU weights. The first axis is the direction; the second is update gate, reset gate or candidate.

    Gates use hard sigmoids, clipped at both ends, which cost a sixth as much as smooth ones. Input
    batches are time-major: one row per position and one column per sequence.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, labels: int, rng: np.random.Generator
    ) -> "ByteTagger":
        """Initialise a model with small random weights and partly open gates."""
        inputs = rng.normal(
            [[[0.25]], [[0.6]], [[0]]],
            [[[0.05]], [[0.05]], [[0.3]]],
            (2, 3, 256, hidden_size),
        )
        recurrent = rng.normal(
            0, [[[0.05]], [[0.05]], [[0.5]]], (2, 3, hidden_size, hidden_size)
        ) / np.sqrt(hidden_size)
        weights = (
            inputs,
            recurrent,
            rng.normal(0, 0.5, (2, labels, hidden_size)),
            np.zeros((labels, 1)),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def limit_gain(self) -> None:
        """Clip the singular values of the recurrent weights to ``MAX_GAIN``, in place."""
        u, singular_values, vh = np.linalg.svd(self.recurrent)
        self.recurrent[:] = u * np.minimum(singular_values, MAX_GAIN)[..., None, :] @ vh

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities, indexed by position, label and sequence."""
        return self._softmax(
            [
                self._read(side, tokens[order])[1:][order]
                for side, order in enumerate(_DIRECTIONS)
            ]
        )

    def pooled_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Sum the label probabilities within each cell of one long sequence, ignoring boundary tokens."""
        n_cells = math.ceil(
            max(len(tokens) / LANES, min(len(tokens), WARM_UP)) / CELL_SIZE
        )
        lanes = (
            np.pad(
                tokens,
                (0, -len(tokens) % (n_cells * CELL_SIZE)),
                constant_values=BOUNDARY_TOKEN,
            )
            .reshape(-1, n_cells * CELL_SIZE)
            .T
        )
        forward_logits = np.empty(
            (n_cells, CELL_SIZE, len(self.bias), lanes.shape[1]), self.bias.dtype
        )
        for cell, active_lanes, logits in self._scores_across_lanes(0, lanes.copy()):
            forward_logits[cell][..., active_lanes] = logits

        lanes, forward_logits, sums = (
            lanes[::-1, ::-1].copy(),
            forward_logits[::-1, ::-1, :, ::-1],
            np.empty_like(forward_logits[:, 0]),
        )
        is_byte = (lanes != BOUNDARY_TOKEN).reshape(n_cells, CELL_SIZE, 1, -1)
        for cell, active_lanes, logits in self._scores_across_lanes(1, lanes):
            probs = (
                self._normalise(logits + forward_logits[cell][..., active_lanes])
                * is_byte[cell][..., active_lanes]
            )
            sums[cell][..., active_lanes] = probs.sum(axis=0)
        return sums.transpose(2, 0, 1).reshape(-1, len(self.bias))[::-1]

    def gradients(
        self, tokens: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the weighted cross-entropy loss over all bytes, given one label per sequence."""
        caches = ([], [])
        states = [
            self._read(side, tokens[order], caches[side])
            for side, order in enumerate(_DIRECTIONS)
        ]
        error = self._softmax(
            [history[1:][order] for history, order in zip(states, _DIRECTIONS)]
        )
        error[:, labels, np.arange(len(labels))] -= 1
        error *= weights[:, None]
        grads_by_direction = [
            self._back_through_time(
                side, tokens[order], states[side], caches[side], error[order]
            )
            for side, order in enumerate(_DIRECTIONS)
        ]
        return [
            *map(np.stack, zip(*grads_by_direction)),
            error.sum(axis=(0, 2))[:, None],
        ]

    def _scores_across_lanes(
        self, side: int, lanes: np.ndarray
    ) -> Iterator[tuple[int, ArrayLike, np.ndarray]]:
        """Yield the cell index, the lanes evaluated and their logits, cell by cell, for one direction.

        A lane is recomputed, superseding its earlier logits, until its initial state matches the previous lane's final state.
        """
        final_states = self._read(side, lanes[-WARM_UP:])[-1]
        initial_states = np.full_like(final_states, np.inf)
        while True:
            carried_states = np.pad(final_states[:-1], ((1, 0), (0, 0)))
            is_stale = (
                np.abs(carried_states - initial_states).max(axis=1) > _STATE_TOLERANCE
            )
            if not is_stale.any():
                return
            stale_lanes = slice(None) if is_stale.all() else is_stale
            state = initial_states[stale_lanes] = carried_states[stale_lanes]
            for cell, tokens in enumerate(lanes.reshape(-1, CELL_SIZE, lanes.shape[1])):
                states = self._read(side, tokens[:, stale_lanes], first=state)[1:]
                yield cell, stale_lanes, self.outputs[side] @ states.swapaxes(1, 2)
                state = states[-1]
            final_states[stale_lanes] = state

    def _read(
        self,
        side: int,
        tokens: np.ndarray,
        cache: list | None = None,
        first: ArrayLike = 0,
    ) -> np.ndarray:
        """Return the initial state ``first`` and the state after each token. ``cache`` collects activations for backpropagation."""
        inputs = self.inputs[side]
        recurrent = self.recurrent[side]
        is_boundary = tokens == BOUNDARY_TOKEN
        states = np.empty(
            (len(tokens) + 1, tokens.shape[1], recurrent.shape[1]), inputs.dtype
        )
        states[0] = first
        for position, (step_tokens, has_boundary) in enumerate(
            zip(tokens, is_boundary.any(axis=1))
        ):
            state = states[position]
            input_proj = inputs.take(step_tokens, axis=1, mode="clip")
            hidden_proj = state @ recurrent
            gates = np.clip(input_proj[:2] + hidden_proj[:2], MIN_GATE, 1)
            candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
            np.add(state, gates[0] * (candidate - state), out=states[position + 1])
            if has_boundary:
                states[position + 1, is_boundary[position]] = 0
            if cache is not None:
                cache.append((gates, candidate, hidden_proj[2]))
        return states

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        return self._normalise(
            sum(
                weights @ state.swapaxes(1, 2)
                for weights, state in zip(self.outputs, states)
            )
        )

    def _normalise(self, logits: np.ndarray) -> np.ndarray:
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def _back_through_time(
        self,
        side: int,
        tokens: np.ndarray,
        states: np.ndarray,
        cache: list,
        error: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        d_state_from_output = error.swapaxes(1, 2) @ self.outputs[side]
        d_input_proj, d_hidden_proj = np.empty(
            (2, len(tokens), 3, *states.shape[1:]), states.dtype
        )
        d_state = np.zeros_like(states[0])
        recurrent_t = self.recurrent[side].swapaxes(1, 2)
        for position in reversed(range(len(tokens))):
            gates, candidate, hidden_proj = cache[position]
            d_state = d_state + d_state_from_output[position]
            d_step = d_input_proj[position]
            d_step[2] = d_state * gates[0] * (1 - candidate**2)
            d_step[0], d_step[1] = (
                d_state * (candidate - states[position]),
                d_step[2] * hidden_proj,
            )
            d_step[:2] *= (gates > MIN_GATE) & (gates < 1)
            d_hidden_proj[position] = d_step
            d_hidden_proj[position, 2] *= gates[1]
            d_state = d_state * (1 - gates[0]) + (
                d_hidden_proj[position] @ recurrent_t
            ).sum(axis=0)

        hidden_size = states.shape[2]
        flat_indices = (256 * np.arange(3)[:, None] + tokens[:, None])[
            ..., None
        ] * hidden_size + np.arange(hidden_size)
        d_inputs = np.bincount(
            flat_indices.ravel(), d_input_proj.ravel(), 3 * 256 * hidden_size
        ).reshape(3, 256, hidden_size)
        d_recurrent = (states[:-1, None].swapaxes(2, 3) @ d_hidden_proj).sum(axis=0)
        return d_inputs, d_recurrent, (error @ states[1:]).sum(axis=0)
