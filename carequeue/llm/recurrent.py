"""A gated recurrent unit (GRU) network with a class-factored softmax, trained and scored locally within one task.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``, and its probability is the class probability
times the member probability. Documents are batched into parallel sequences called *lanes*. Recurrent arrays are indexed
by time step, hidden unit and lane, which keeps every gate contiguous in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from carequeue.llm.learning import Adam
from carequeue.llm.tasks import iter_runs

# End-of-document symbol. As an input it resets the hidden state, so no context leaks between documents.
END_SYMBOL = 0

_TRAINING_LANES, _SCORING_LANES = 512, 1024
# Tasks with few symbols use fewer lanes so that they still make about this many optimizer updates.
_TARGET_UPDATES = 120
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class Architecture:
    """Network dimensions and the ``window`` length, in time steps, for truncated backpropagation."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the embedding, input, recurrent, class and member weights. The last two end in a bias column."""
        gate_shape = (3 * self.hidden, self.hidden)
        units_with_bias = self.hidden + 1
        output_shapes = (self.classes, units_with_bias), (
            self.classes,
            self.class_size,
            units_with_bias,
        )
        return [(self.symbols, self.hidden), gate_shape, gate_shape, *output_shapes]


class _UnrolledStates(NamedTuple):
    embedded: np.ndarray
    continues: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class _WindowPredictions(NamedTuple):
    """Predictions for one window, sorted by the indices in ``order`` so that targets are grouped by class."""

    order: np.ndarray
    states: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    class_chances: np.ndarray
    member_chances: np.ndarray


class Network:
    """A GRU whose weight matrices are views of one flat vector, which is cheap to serialize, update and average."""

    def __init__(self, architecture: Architecture, weights: np.ndarray) -> None:
        self.architecture = architecture
        self.weights = weights
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in architecture.shapes])[:-1]
        )
        self.embedding, self.input, self.recurrent, self.to_class, self.to_member = (
            part.reshape(shape) for part, shape in zip(parts, architecture.shapes)
        )

    def __reduce__(self) -> tuple:
        return Network, (self.architecture, self.weights)

    @classmethod
    def untrained(
        cls, architecture: Architecture, frequencies: np.ndarray, seed: int = 0
    ) -> Network:
        """Initialize a network that predicts the unigram distribution. All ``frequencies`` must be positive."""
        network = cls(
            architecture, np.zeros(sum(map(math.prod, architecture.shapes)), np.float32)
        )
        rng = np.random.default_rng(seed)
        for matrix in (network.embedding, network.input, network.recurrent):
            matrix[:] = rng.normal(
                0, 0.5 / math.sqrt(architecture.hidden), matrix.shape
            )
        freqs_by_class = frequencies.reshape(architecture.classes, -1)
        network.to_class[:, -1] = np.log(
            freqs_by_class.sum(axis=1) / freqs_by_class.sum()
        )
        network.to_member[:, :, -1] = np.log(
            freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each concatenated document. Every document must end with ``END_SYMBOL``.

        Each lane holds whole documents and carries its hidden state across windows, so every symbol is conditioned on
        all preceding symbols in its document.
        """
        doc_offsets = np.concatenate([[0], np.flatnonzero(symbols == END_SYMBOL) + 1])
        lane_offsets = np.unique(
            doc_offsets[
                np.searchsorted(
                    doc_offsets, np.linspace(0, len(symbols), _SCORING_LANES + 1)
                )
            ]
        )
        starts, ends = lane_offsets[:-1], lane_offsets[1:]
        state = np.zeros((self.architecture.hidden, len(starts)), self.weights.dtype)
        log_probs = np.zeros(len(symbols))
        while len(starts):
            # As lanes finish, a longer window fits in the same memory.
            num_steps = min(
                self.architecture.window * _SCORING_LANES // len(starts),
                (ends - starts).max(),
            )
            positions = starts + np.arange(num_steps)[:, None]
            hidden_states = self._unroll(
                symbols[np.minimum(positions, ends) - 1], state
            ).after
            predictions = self._predict(
                hidden_states,
                symbols[np.minimum(positions, ends - 1)],
                np.flatnonzero(positions < ends),
            )
            log_probs[positions.ravel()[predictions.order]] = _target_log10_probs(
                predictions
            )
            is_active = starts + num_steps < ends
            starts = starts[is_active] + num_steps
            ends = ends[is_active]
            state = hidden_states[-1][:, is_active]
        return np.add.reduceat(log_probs, doc_offsets[:-1])

    def trained(self, symbols: np.ndarray, learning_rate: float) -> Network:
        """Return a copy trained for one epoch on concatenated documents, using Adam and truncated backpropagation."""
        window = self.architecture.window
        num_lanes = min(
            _TRAINING_LANES, math.ceil(len(symbols) / (window * _TARGET_UPDATES))
        )
        num_steps = math.ceil(len(symbols) / num_lanes)
        network = Network(self.architecture, self.weights.copy())
        optimizer = Adam(network.weights, learning_rate)
        state = np.zeros((self.architecture.hidden, num_lanes), self.weights.dtype)
        for start in range(0, num_steps, window):
            positions = (
                np.arange(num_lanes) * num_steps
                + np.arange(start, min(start + window, num_steps))[:, None]
            )
            valid_indices = np.flatnonzero(positions < len(symbols))
            positions = np.minimum(positions, len(symbols) - 1)
            gradient, state = network.gradient(
                symbols[positions - 1], symbols[positions], valid_indices, state
            )
            gradient /= max(
                num_lanes * window, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM
            )
            optimizer.step(gradient)
        return network

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        valid_indices: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradient for one window's valid targets, and the final hidden state."""
        grads = Network(self.architecture, np.zeros_like(self.weights))
        unrolled = self._unroll(inputs, state)
        predictions = self._predict(unrolled.after, targets, valid_indices)
        grad_states = np.zeros(
            (inputs.size, self.architecture.hidden), self.weights.dtype
        )
        grad_states[predictions.order] = self._back_through_softmax(predictions, grads)
        self._back_through_time(
            inputs, unrolled, grad_states.reshape(*inputs.shape, -1), grads
        )
        return grads.weights, unrolled.after[-1]

    def _unroll(self, inputs: np.ndarray, state: np.ndarray) -> _UnrolledStates:
        hidden = self.architecture.hidden
        embedded = self.embedding.take(inputs, axis=0)
        state_mask = (inputs != END_SYMBOL).astype(state.dtype)
        gates = self.input @ embedded.transpose(0, 2, 1)
        recurrent_projs = np.empty_like(gates)
        prev_states, next_states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step, step_gates in enumerate(gates):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            recurrent_proj = np.matmul(self.recurrent, state, out=recurrent_projs[step])
            update_and_reset = step_gates[: 2 * hidden]
            candidate = step_gates[2 * hidden :]
            update_and_reset += recurrent_proj[: 2 * hidden]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and cannot overflow.
            np.tanh(update_and_reset, out=update_and_reset)
            update_and_reset += 1
            update_and_reset *= 0.5
            candidate += update_and_reset[hidden:] * recurrent_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                update_and_reset[:hidden] * (state - candidate),
                out=next_states[step],
            )
        return _UnrolledStates(
            embedded, state_mask, prev_states, recurrent_projs, gates, next_states
        )

    def _predict(
        self, hidden_states: np.ndarray, targets: np.ndarray, valid_indices: np.ndarray
    ) -> _WindowPredictions:
        targets = targets.ravel()
        class_size = self.architecture.class_size
        order = valid_indices[np.argsort(targets[valid_indices], kind="stable")]
        classes, members = np.divmod(targets[order], class_size)
        states = np.ones(
            (len(hidden_states), hidden_states.shape[2], self.architecture.hidden + 1),
            hidden_states.dtype,
        )
        states[:, :, :-1] = hidden_states.transpose(0, 2, 1)
        states = states.reshape(len(targets), -1).take(order, axis=0)
        member_logits = np.empty((class_size, len(order)), hidden_states.dtype)
        for start, end in iter_runs(classes):
            np.matmul(
                self.to_member[classes[start]],
                states[start:end].T,
                out=member_logits[:, start:end],
            )
        return _WindowPredictions(
            order,
            states,
            classes,
            members,
            _softmax(self.to_class @ states.T),
            _softmax(member_logits),
        )

    def _back_through_softmax(
        self, predictions: _WindowPredictions, grads: Network
    ) -> np.ndarray:
        _, states, classes, members, class_errors, member_errors = predictions
        columns = np.arange(len(states))
        class_errors[classes, columns] -= 1
        member_errors[members, columns] -= 1
        grads.to_class[:] = class_errors @ states
        grad_states = class_errors.T @ self.to_class[:, :-1]
        for start, end in iter_runs(classes):
            errors = member_errors[:, start:end]
            grads.to_member[classes[start]] = errors @ states[start:end]
            grad_states[start:end] += errors.T @ self.to_member[classes[start], :, :-1]
        return grad_states

    def _back_through_time(
        self,
        inputs: np.ndarray,
        unrolled: _UnrolledStates,
        grad_states: np.ndarray,
        grads: Network,
    ) -> None:
        hidden = self.architecture.hidden
        grad_gates = np.empty_like(unrolled.gates[0])
        grad_embedded = np.empty((hidden, *inputs.shape), grad_states.dtype)
        grad_update, grad_reset, grad_candidate = grad_gates.reshape(3, hidden, -1)
        grad_hidden = np.zeros_like(unrolled.after[0])
        for step in reversed(range(len(inputs))):
            update, reset, candidate = unrolled.gates[step].reshape(3, hidden, -1)
            grad_hidden += grad_states[step].T
            grad_candidate_out = grad_hidden * (1 - update)
            np.multiply(
                grad_candidate_out, 1 - candidate * candidate, out=grad_candidate
            )
            np.multiply(
                2 * grad_candidate_out,
                unrolled.after[step] - candidate,
                out=grad_update,
            )
            grad_recurrent_proj = grad_candidate * reset
            np.multiply(
                grad_recurrent_proj * unrolled.recalled[step, 2 * hidden :],
                2 - 2 * reset,
                out=grad_reset,
            )
            grads.input += grad_gates @ unrolled.embedded[step]
            grad_embedded[:, step] = self.input.T @ grad_gates
            grad_candidate[:] = grad_recurrent_proj
            grads.recurrent += grad_gates @ unrolled.before[step].T
            grad_hidden = (
                grad_hidden * update + self.recurrent.T @ grad_gates
            ) * unrolled.continues[step]
        symbols = inputs.ravel().astype(np.intp)
        for unit, unit_grads in enumerate(grad_embedded.reshape(hidden, -1)):
            grads.embedding[:, unit] = np.bincount(
                symbols, unit_grads, self.architecture.symbols
            )


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


def _target_log10_probs(predictions: _WindowPredictions) -> np.ndarray:
    columns = np.arange(len(predictions.order))
    class_probs = predictions.class_chances[predictions.classes, columns].astype(
        np.float64
    )
    target_probs = (
        class_probs * predictions.member_chances[predictions.members, columns]
    )
    return np.log10(np.maximum(target_probs, np.finfo(np.float32).tiny))
