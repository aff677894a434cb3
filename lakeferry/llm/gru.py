"""A GRU language model with a class-factored softmax over a stream of symbols.

Symbol ``s`` is member ``s % members`` of class ``s // members``, and its probability is
``P(class) * P(member | class)``. Symbol 0 marks the end of a document and resets the hidden state.
The stream is split into contiguous sequences (lanes) that are batched and processed in short
windows. Training uses truncated backpropagation through time: the hidden state carries across
windows, but gradients do not. See Cho et al., "Learning phrase representations using RNN
encoder-decoder" (2014), and Mikolov et al., "Extensions of recurrent neural network language
model" (2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

END_SYMBOL = 0

_WINDOW = 16
_MOST_LANES, _FEWEST_LANES = 384, 4
# Short streams use fewer lanes so that they still get about this many optimizer steps.
_UPDATES_PER_STREAM = 128


@dataclass(frozen=True)
class NetworkShape:
    """Dimensions of a network with a vocabulary of ``classes * members`` symbols."""

    classes: int = 32
    members: int = 32
    width: int = 16

    def arrays(self) -> list[tuple[int, ...]]:
        """Return the parameter shapes. A matrix's extra column holds its biases."""
        width_with_bias = self.width + 1
        return [
            (self.classes * self.members, self.width),
            (3 * self.width, width_with_bias),
            (3 * self.width, self.width),
            (self.classes, width_with_bias),
            (self.classes, self.members, width_with_bias),
        ]


class Network:
    """Network parameters or their gradients, exposed as named views of the ``flat`` vector."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray | None = None):
        ends = np.cumsum([math.prod(dims) for dims in shape.arrays()])
        self.shape = shape
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else flat
        views = map(np.reshape, np.split(self.flat, ends[:-1]), shape.arrays())
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = views

    @classmethod
    def initial(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> Network:
        """Initialize a network to predict the unigram ``frequencies``, which must be positive."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        for matrix in (network.from_input[:, :-1], network.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(shape.width), matrix.shape)
        # Spread the update gate biases so that units retain state over different timescales.
        network.from_input[shape.width : 2 * shape.width, -1] = np.linspace(
            -1, 3, shape.width
        )
        by_class = frequencies.reshape(shape.classes, shape.members)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability given the preceding part of its document."""
        doc_starts = np.concatenate(
            [[0], np.flatnonzero(stream[:-1] == END_SYMBOL) + 1]
        )
        lane_size = math.ceil(len(stream) / _MOST_LANES)
        lane_starts = doc_starts[np.diff(doc_starts // lane_size, prepend=-1) > 0]
        result = np.empty(len(stream), np.float32)
        for window in self.windows(stream, lane_starts):
            result[window.positions] = window.log_probabilities
        return result

    def windows(self, stream: np.ndarray, lane_starts: np.ndarray) -> Iterator[Window]:
        """Yield the forward pass for each window of ``stream``.

        Lanes are sorted longest first so that finished ones can be sliced off the batch.
        """
        sizes = np.diff(lane_starts, append=len(stream))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = lane_starts[order], sizes[order]
        state = np.zeros((self.shape.width, len(starts)), self.flat.dtype)
        for offset in range(0, sizes[0], _WINDOW):
            n_lanes = np.count_nonzero(sizes > offset)
            steps = np.arange(offset, offset + _WINDOW)[:, None]
            window = Window(
                self, stream, starts[:n_lanes] + steps, steps < sizes[:n_lanes], state
            )
            state = window.states[-1]
            yield window


class Window:
    """The forward and backward pass over a (steps, lanes) grid of stream positions."""

    def __init__(
        self,
        net: Network,
        stream: np.ndarray,
        positions: np.ndarray,
        mask: np.ndarray,
        state: np.ndarray,
    ):
        self.net = net
        # The stream ends with END_SYMBOL, so wrapping around also starts the first document.
        self.inputs = stream.take(positions - 1, mode="wrap").astype(np.intp)
        self._recur(state[:, : positions.shape[1]])

        valid_indices = np.flatnonzero(mask)
        targets = stream[positions.reshape(-1)[valid_indices]]
        class_order = np.argsort(targets, kind="stable")
        self.cells = valid_indices[class_order]
        self.positions = positions.reshape(-1)[self.cells]
        self._predict(
            *np.divmod(targets[class_order].astype(np.intp), net.shape.members)
        )

    def _recur(self, state: np.ndarray) -> None:
        net, width = self.net, self.net.shape.width
        self.embedded = net.embedding.take(self.inputs, axis=0)
        self.carried = (self.inputs != END_SYMBOL).astype(state.dtype)
        # Row layout per step: reset gate, update gate, candidate state.
        self.gates = net.from_input[:, :-1] @ self.embedded.transpose(0, 2, 1)
        self.gates += net.from_input[:, -1:]
        self.echoes = np.empty_like(self.gates)
        self.before, self.states = np.empty((2, _WINDOW, *state.shape), state.dtype)
        steps = zip(self.gates, self.echoes, self.before, self.states, self.carried)
        for gates, hidden_proj, h_prev, h_next, carry_mask in steps:
            np.multiply(state, carry_mask, out=h_prev)
            np.matmul(net.from_state, h_prev, out=hidden_proj)
            reset_update = gates[: 2 * width]
            candidate = gates[2 * width :]
            reset_update += hidden_proj[: 2 * width]
            _sigmoid_in_place(reset_update)
            candidate += reset_update[:width] * hidden_proj[2 * width :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, reset_update[width:] * (h_prev - candidate), out=h_next
            )

    def _predict(self, classes: np.ndarray, members: np.ndarray) -> None:
        """Compute target log-probabilities. Targets are sorted, so each class needs one matmul."""
        net, count = self.net, len(classes)
        with_bias = np.ones((*self.inputs.shape, net.shape.width + 1), net.flat.dtype)
        with_bias[:, :, :-1] = self.states.transpose(0, 2, 1)
        self.hidden = with_bias.reshape(self.inputs.size, -1).take(self.cells, axis=0)
        bounds = pairwise(
            np.searchsorted(classes, np.arange(net.shape.classes + 1)).tolist()
        )
        self.runs = [
            (c, slice(low, high)) for c, (low, high) in enumerate(bounds) if low < high
        ]

        self.class_chances = net.to_class @ self.hidden.T
        self.member_chances = np.empty((net.shape.members, count), net.flat.dtype)
        for class_id, run in self.runs:
            np.matmul(
                net.to_member[class_id],
                self.hidden[run].T,
                out=self.member_chances[:, run],
            )
        self.picks = [rows * count + np.arange(count) for rows in (classes, members)]
        self.log_probabilities = sum(
            map(
                _softmax_in_place, (self.class_chances, self.member_chances), self.picks
            )
        )

    def gradient(self) -> np.ndarray:
        """Return the gradient of the window's mean negative log-likelihood.

        Call this only once: it overwrites the probabilities cached by the forward pass.
        """
        grads = Network(self.net.shape, np.zeros_like(self.net.flat))
        self._through_time(grads, self._through_output(grads))
        return grads.flat / len(self.cells)

    def _through_output(self, grads: Network) -> np.ndarray:
        net = self.net
        d_class_logits = self.class_chances
        d_member_logits = self.member_chances
        for d_logits, target_indices in zip(
            (d_class_logits, d_member_logits), self.picks
        ):
            d_logits.reshape(-1)[target_indices] -= 1
        grads.to_class[:] = d_class_logits @ self.hidden
        d_hidden = d_class_logits.T @ net.to_class[:, :-1]
        for class_id, run in self.runs:
            grads.to_member[class_id] = d_member_logits[:, run] @ self.hidden[run]
            d_hidden[run] += d_member_logits[:, run].T @ net.to_member[class_id, :, :-1]
        d_states = np.zeros_like(self.embedded)
        d_states.reshape(self.inputs.size, -1)[self.cells] = d_hidden
        return np.ascontiguousarray(d_states.transpose(0, 2, 1))

    def _through_time(self, grads: Network, d_states: np.ndarray) -> None:
        net, width = self.net, self.net.shape.width
        d_inputs, d_next = np.empty_like(self.embedded), 0
        d_gates = np.empty_like(self.gates[0])
        d_reset, d_update, d_candidate = d_gates.reshape(3, width, -1)
        for step in reversed(range(_WINDOW)):
            reset, update, candidate = self.gates[step].reshape(3, width, -1)
            d_state = d_states[step] + d_next
            d_carry = d_state * update
            d_candidate_out = d_state - d_carry
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate_out, self.states[step] - candidate, out=d_update)
            d_hidden_proj = d_candidate * reset
            np.multiply(
                d_hidden_proj * self.echoes[step, 2 * width :], 1 - reset, out=d_reset
            )

            grads.from_input[:, :-1] += d_gates @ self.embedded[step]
            grads.from_input[:, -1] += d_gates.sum(axis=1)
            np.matmul(d_gates.T, net.from_input[:, :-1], out=d_inputs[step])
            d_candidate[:] = d_hidden_proj
            grads.from_state += d_gates @ self.before[step].T
            d_next = (d_carry + net.from_state.T @ d_gates) * self.carried[step]
        flat_indices = (self.inputs[:, :, None] * width + np.arange(width)).reshape(-1)
        np.add.at(grads.embedding.reshape(-1), flat_indices, d_inputs.reshape(-1))


class Trainer:
    """Trains a network in place with one Adam step per window."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network
        self.rate = learning_rate
        self.steps = 0
        self.mean, self.square = np.zeros((2, len(network.flat)), np.float32)

    def learn(self, stream: np.ndarray) -> None:
        """Train for one epoch on ``stream``."""
        n_lanes = np.clip(
            len(stream) // (_WINDOW * _UPDATES_PER_STREAM), _FEWEST_LANES, _MOST_LANES
        )
        lane_size = _WINDOW * math.ceil(len(stream) / (n_lanes * _WINDOW))
        for window in self.network.windows(
            stream, np.arange(0, len(stream), lane_size)
        ):
            # The epsilon keeps moments with zero gradient from decaying into slow subnormal floats.
            gradient = window.gradient() + np.float32(1e-15)
            self.steps += 1
            self.mean += 0.1 * (gradient - self.mean)
            self.square += 0.01 * (gradient * gradient - self.square)
            correction = math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            self.network.flat -= (
                self.rate * correction * self.mean / (np.sqrt(self.square) + 1e-6)
            )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax_in_place(logits: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Apply a column-wise softmax in place; return log-probabilities at flat indices ``picks``."""
    logits -= logits.max(axis=0)
    target_logits = logits.reshape(-1)[picks]
    np.exp(logits, out=logits)
    totals = logits.sum(axis=0)
    logits *= 1 / totals
    return target_logits - np.log(totals)
