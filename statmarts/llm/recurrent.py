"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Windows are batched as the columns of a symbol array, so each time step processes the whole batch.
"""

from collections.abc import Iterable, Iterator

import numpy as np

PADDING_ID = 256

# Indices of the update gate, reset gate and candidate state on axis 0 of a direction's weights.
_KEEP, _RESET, _PROPOSAL = range(3)


class ByteTagger:
    """A byte-level GRU tagger with input, recurrent and output weights for each direction."""

    def __init__(
        self, labels: int, units: int, seed: int, precision: type = np.float32
    ):
        rng = np.random.default_rng(seed)
        self.inputs = rng.normal(0, 0.3, (2, 3, PADDING_ID + 1, units)).astype(
            precision
        )
        self.recurrent = rng.normal(0, 0.5 / units**0.5, (2, 3, units, units)).astype(
            precision
        )
        self.outputs = rng.normal(0, 1 / units, (2, labels, units)).astype(precision)
        # Padding saturates the update gate, so it leaves the state unchanged and gets no gradient.
        self.inputs[:, _KEEP, PADDING_ID] = 1e4

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (positions, labels, windows)."""
        return self._labelled(
            symbols, [self._steps(symbols, direction) for direction in (0, 1)]
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean per-position cross-entropy, given each window's label."""
        passes = [list(self._steps(symbols, direction)) for direction in (0, 1)]
        d_logits = self._labelled(symbols, passes)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = symbols != PADDING_ID
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        grads = [
            self._backpropagate(symbols, direction, passes[direction], d_logits)
            for direction in (0, 1)
        ]
        return [np.stack(pair) for pair in zip(*grads)]

    def train(
        self, batches: Iterable[tuple], num_steps: int, learning_rate: float = 0.03
    ) -> None:
        """Train on ``num_steps`` (symbols, labels) batches using Adam with learning rate decay."""
        moments = [
            np.zeros((2, *weights.shape), weights.dtype) for weights in self.weights
        ]
        for step, batch in zip(range(1, num_steps + 1), batches):
            gradients = self.gradients(*batch)
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            step_size = (
                learning_rate
                * (1 - (step - 1) / num_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                self.weights, gradients, moments
            ):
                gradient /= max(norm, 1)
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (np.square(gradient) - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)

    def _steps(self, symbols: np.ndarray, direction: int) -> Iterator[tuple]:
        """Run one direction, yielding each position, its hidden state and the backprop cache."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], inputs.shape[-1]), inputs.dtype)
        for position in range(len(symbols))[:: -1 if direction else 1]:
            gates = inputs.take(symbols[position], axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates = gates[:_PROPOSAL]
            candidate = gates[_PROPOSAL]
            sigmoid_gates += hidden_proj[:_PROPOSAL]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[_KEEP]
            state += candidate
            yield position, state, (prev_state, gates, hidden_proj[_PROPOSAL])

    def _labelled(
        self, symbols: np.ndarray, passes: list[Iterable[tuple]]
    ) -> np.ndarray:
        shape = len(symbols), self.outputs.shape[1], symbols.shape[1]
        scores = np.zeros(shape, self.outputs.dtype)
        for outputs, steps in zip(self.outputs, passes):
            for position, state, _ in steps:
                scores[position] += outputs @ state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _backpropagate(
        self,
        symbols: np.ndarray,
        direction: int,
        steps: list[tuple],
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate through time to get the gradients of one direction's three weight arrays."""
        recurrent = self.recurrent[direction]
        outputs = self.outputs[direction]
        d_gates = np.empty((3, *symbols.shape, recurrent.shape[-1]), recurrent.dtype)
        d_recurrent = np.zeros_like(recurrent)
        d_outputs = np.zeros_like(outputs)
        d_state = 0
        recurrent_t = recurrent.transpose(0, 2, 1).copy()
        for (
            position,
            state,
            (prev_state, (update, reset, candidate), hidden_proj),
        ) in reversed(steps):
            d_outputs += d_logits[position] @ state
            d_state = d_state + d_logits[position].T @ outputs
            d_candidate = d_state * (1 - update)
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_hidden_proj = d_gates[:, position]
            d_hidden_proj[_KEEP] = d_candidate * update * (prev_state - candidate) * 2
            d_hidden_proj[_PROPOSAL] = d_candidate_preact * reset
            d_hidden_proj[_RESET] = (
                d_hidden_proj[_PROPOSAL] * hidden_proj * (2 - 2 * reset)
            )
            d_recurrent += prev_state.T @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ recurrent_t).sum(axis=0)
            d_gates[_PROPOSAL, position] = d_candidate_preact
        unique_symbols, inverse_indices = np.unique(
            symbols.ravel(), return_inverse=True
        )
        d_inputs = np.zeros_like(self.inputs[direction])
        one_hot = np.eye(len(unique_symbols), dtype=d_gates.dtype)[inverse_indices]
        d_inputs[:, unique_symbols] = one_hot.T @ d_gates.reshape(3, symbols.size, -1)
        return d_inputs, d_recurrent, d_outputs
