"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a text.

The cell follows Cho et al. (2014). Input is a symbol matrix with one row per time step and one column per text
window. Both directions run in the same loop, stacked on the leading axis of the hidden state. Each starts from
an initial state (zero by default), so state can be carried between adjacent windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. The update gate is zero for this symbol, so the hidden state is unchanged.
PADDING = 256
SYMBOLS = PADDING + 1

UPDATE, RESET, CANDIDATE = range(3)
BOTH_WAYS, BACKWARDS = slice(0, 2), slice(1, 2)


class GruNetwork(NamedTuple):
    """The network weights. Gradients use the same structure."""

    inputs: np.ndarray  # shape: (gates, directions * symbols, units)
    recurrent: np.ndarray  # shape: (gates, directions, units, units)
    outputs: np.ndarray  # shape: (directions, classes, units)
    bias: np.ndarray  # shape: (classes, 1)

    @classmethod
    def random(cls, units: int, n_classes: int, rng: np.random.Generator) -> GruNetwork:
        """Initialise small random weights, with update gates biased towards retaining the previous state."""
        inputs = rng.normal(0, 0.2, (3, 2, SYMBOLS, units))
        inputs[UPDATE] -= 1
        inputs[UPDATE, :, PADDING] = -1000
        recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
        outputs = rng.normal(0, units**-0.5, (2, n_classes, units))
        params = (
            inputs.reshape(3, -1, units),
            recurrent,
            outputs,
            np.zeros((n_classes, 1)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by class, position and window, with 0 at padded positions."""
        return self.labelled(symbols)[0]

    def labelled(
        self, symbols: np.ndarray, initial_state: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`probabilities` and each window's final hidden state in the forward direction."""
        states = self._states(symbols, initial_state)
        return self._classes(states, symbols), states[0, -1]

    def read_backwards(
        self, symbols: np.ndarray, initial_state: np.ndarray
    ) -> np.ndarray:
        """Return each window's final hidden state in the backward direction."""
        return self._states(symbols, initial_state[None], ways=BACKWARDS)[0, -1]

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray, carry: np.ndarray | None = None
    ) -> GruNetwork:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

        ``labels`` holds each window's class. ``carry`` holds the initial states and is overwritten with the final ones.
        """
        tape = []
        states = self._states(symbols, None if carry is None else carry.copy(), tape)
        if carry is not None:
            carry[:] = states[:, -1]
        mask = symbols != PADDING
        d_logits = self._classes(states, symbols)
        d_logits -= (np.arange(len(self.bias))[:, None, None] == labels) & mask
        d_logits /= max(int(mask.sum()), 1)
        d_directional_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_states = (d_directional_logits.transpose(0, 2, 1) @ self.outputs).reshape(
            states.shape
        )

        d_preactivations = np.empty(
            (len(symbols), 3, *states[:, 0].shape), states.dtype
        )
        d_recurrent = np.zeros_like(self.recurrent)
        d_hidden = np.zeros_like(states[:, 0])
        for step in reversed(range(len(symbols))):
            prev_state, (update, reset), hidden_proj, candidate = tape[step]
            d_hidden += d_states[:, step]
            d_gates = d_preactivations[step]
            d_gates[CANDIDATE] = d_hidden * update * (1 - candidate * candidate)
            d_gates[UPDATE] = (
                d_hidden * (candidate - prev_state) * update * (1 - update)
            )
            d_gates[RESET] = d_gates[CANDIDATE] * hidden_proj * reset * (1 - reset)
            d_hidden_proj = np.stack(
                [d_gates[UPDATE], d_gates[RESET], d_gates[CANDIDATE] * reset]
            )
            d_recurrent += prev_state.transpose(0, 2, 1) @ d_hidden_proj
            d_hidden = d_hidden * (1 - update) + (
                d_hidden_proj @ self.recurrent.transpose(0, 1, 3, 2)
            ).sum(0)

        indices = _input_weight_indices(symbols).ravel()
        d_inputs = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, d_inputs.shape[2]):
            d_inputs[gate, :, unit] = np.bincount(
                indices, d_preactivations[:, gate, ..., unit].ravel(), 2 * SYMBOLS
            )
        d_outputs = d_directional_logits @ states.reshape(2, symbols.size, -1)
        return GruNetwork(
            d_inputs,
            d_recurrent,
            d_outputs,
            d_directional_logits[0].sum(1, keepdims=True),
        )

    def _states(
        self,
        symbols: np.ndarray,
        initial_state: np.ndarray | None,
        tape: list | None = None,
        ways: slice = BOTH_WAYS,
    ) -> np.ndarray:
        """Return hidden states by direction, step, window and unit. ``tape`` records activations for backpropagation."""
        recurrent = self.recurrent[:, ways]
        states = np.empty(
            (recurrent.shape[1], *symbols.shape, self.inputs.shape[2]),
            self.inputs.dtype,
        )
        state = np.zeros_like(states[:, 0]) if initial_state is None else initial_state
        for step, indices in enumerate(_input_weight_indices(symbols)[:, ways]):
            input_proj = self.inputs.take(indices, axis=1)
            hidden_proj = state @ recurrent
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:CANDIDATE] + hidden_proj[:CANDIDATE])
            )
            candidate = np.tanh(
                input_proj[CANDIDATE] + gates[RESET] * hidden_proj[CANDIDATE]
            )
            if tape is not None:
                tape.append((state, gates, hidden_proj[CANDIDATE], candidate))
            states[:, step] = state = state + gates[UPDATE] * (candidate - state)
        return states

    def _classes(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        directional_logits = self.outputs @ states.reshape(
            2, symbols.size, -1
        ).transpose(0, 2, 1)
        forward_logits, backward_logits = directional_logits.reshape(
            2, -1, *symbols.shape
        )
        logits = forward_logits + backward_logits[:, ::-1] + self.bias[:, None]
        exp_logits = np.exp(logits - logits.max(0))
        return exp_logits * ((symbols != PADDING) / exp_logits.sum(0))


def _input_weight_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the row index into the input weights for each step, direction and window."""
    return np.stack([symbols, symbols[::-1] + SYMBOLS], axis=1).astype(np.intp)
