"""A gated recurrent unit (GRU) network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), in NumPy.

The model predicts *symbols*. The first `n_word_symbols` are individual words, grouped into equal-sized classes, and
symbol 0 marks the end of a document. Each remaining symbol has its own class. The hidden state has one column per
*lane*, that is, per sequence in the batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfcast.llm import ragged

END_SYMBOL = 0

_SCORED_AT_ONCE = 8192
_SAFE_EXPONENT = 70
# Short inputs are trained with a smaller batch size so that they still produce this many updates.
_MIN_UPDATES = 48
# Adam hyperparameters: beta1, beta2 and epsilon.
_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.99
_GUARD = 1e-6


@dataclass(frozen=True)
class NetworkConfig:
    """Model sizes and training hyperparameters. Each batch holds up to `lanes` sequences of `window` time steps."""

    hidden: int = 16
    word_classes: int = 32
    class_size: int = 64
    other_classes: int = 32
    window: int = 16
    lanes: int = 512
    learning_rate: float = 0.02

    @property
    def n_word_symbols(self) -> int:
        return self.word_classes * self.class_size

    @property
    def n_symbols(self) -> int:
        return self.n_word_symbols + self.other_classes

    @property
    def shapes(self) -> Weights:
        return Weights(
            embedding=(self.hidden, self.n_symbols),
            input=(3 * self.hidden, self.hidden + 1),
            recurrent=(3 * self.hidden, self.hidden),
            classes=(1, self.word_classes + self.other_classes, self.hidden + 1),
            words=(self.word_classes, self.class_size, self.hidden + 1),
        )

    def unflatten(self, flat: np.ndarray) -> Weights:
        """Return the weight arrays as views into the flat parameter vector."""
        offsets = ragged.lengths_to_offsets([math.prod(shape) for shape in self.shapes])
        return Weights(
            *(
                flat[start:end].reshape(shape)
                for (start, end), shape in zip(pairwise(offsets), self.shapes)
            )
        )

    def initial_parameters(
        self, symbol_counts: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return parameters initialized so that the model predicts the unigram distribution."""
        flat = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        weights = self.unflatten(flat)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.input, weights.recurrent):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        counts = symbol_counts + 1e-6
        word_counts = counts[: self.n_word_symbols].reshape(
            self.word_classes, self.class_size
        )
        class_counts = np.concatenate(
            [word_counts.sum(axis=1), counts[self.n_word_symbols :]]
        )
        weights.classes[:, :, -1] = np.log(class_counts / class_counts.sum())
        weights.words[:, :, -1] = np.log(
            word_counts / word_counts.sum(axis=1, keepdims=True)
        )
        return flat


class Weights(NamedTuple):
    """Model weights. Gates are stacked as update, reset, candidate. A column beyond the hidden size is the bias."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    words: np.ndarray


# (previous state, update and reset gates, recurrent projection for the candidate, candidate state)
_StepCache = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def log_likelihoods(
    config: NetworkConfig,
    parameters: np.ndarray,
    symbols: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the natural log probability of each document.

    `symbols` holds the concatenated documents, each terminated by `END_SYMBOL`. Documents are scored as a batch,
    and each carries its hidden state across windows up to its last symbol.
    """
    weights = config.unflatten(parameters)
    inputs = np.roll(symbols, 1)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = ragged.lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    totals = np.zeros(len(lengths))
    state = np.zeros((config.hidden, len(lengths)), parameters.dtype)
    offset = 0
    while n_active := np.count_nonzero(lengths > offset):
        n_steps = min(
            max(_SCORED_AT_ONCE // n_active, 1), lengths[n_active // 2] - offset
        )
        steps = np.arange(offset, offset + n_steps)[:, None]
        positions = starts[:n_active] + np.minimum(steps, lengths[:n_active] - 1)
        hidden, state, _ = _forward(
            weights,
            _embed(weights, inputs[positions]),
            inputs[positions],
            state[:, :n_active],
        )
        log_probs = _hierarchical_log_softmax(
            config, weights, hidden, symbols[positions].ravel()
        )[0].reshape(positions.shape)
        totals[longest_first[:n_active]] += log_probs.sum(
            axis=0, dtype=np.float64, where=steps < lengths[:n_active]
        )
        offset += n_steps
    return totals


def window_gradient(
    config: NetworkConfig,
    parameters: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed loss, its gradient and the final hidden state for a window of shape (steps, lanes).

    Backpropagation is truncated at the first step of the window.
    """
    weights = config.unflatten(parameters)
    flat_grad = np.zeros_like(parameters)
    grads = config.unflatten(flat_grad)
    hidden_size = config.hidden
    embedded = _embed(weights, inputs)
    hidden, state, caches = _forward(weights, embedded, inputs, state)
    log_probs, grad_hidden = _hierarchical_log_softmax(
        config, weights, hidden, targets.ravel(), grads
    )

    grad_hidden = grad_hidden.reshape(*inputs.shape, hidden_size)
    grad_input_proj = np.empty(
        (len(caches), 3 * hidden_size, inputs.shape[1]), parameters.dtype
    )
    grad_state = np.zeros_like(state)
    carry_mask = (inputs != END_SYMBOL).astype(parameters.dtype)
    for t in reversed(range(len(caches))):
        prev_state, gates, recurrent_proj, candidate = caches[t]
        grad_state += grad_hidden[t].T
        grad_carry = grad_state * gates[:hidden_size]
        grad_candidate = (grad_state - grad_carry) * (1 - candidate * candidate)
        grad_gates = grad_input_proj[t]
        grad_gates[:hidden_size], grad_gates[hidden_size : 2 * hidden_size] = (
            grad_state * (prev_state - candidate),
            grad_candidate * recurrent_proj,
        )
        grad_gates[: 2 * hidden_size] *= gates * (1 - gates)
        grad_gates[2 * hidden_size :] = grad_candidate * gates[hidden_size:]
        grads.recurrent[:] += grad_gates @ prev_state.T
        grad_state = (grad_carry + weights.recurrent.T @ grad_gates) * carry_mask[t]
        grad_gates[2 * hidden_size :] = grad_candidate

    grads.input[:] = (grad_input_proj @ embedded.transpose(0, 2, 1)).sum(axis=0)
    grad_embedded = weights.input[:, :hidden_size].T @ grad_input_proj
    for row in range(hidden_size):
        grads.embedding[row] = np.bincount(
            inputs.ravel(), grad_embedded[:, row].ravel(), config.n_symbols
        )
    return -float(log_probs.sum()), flat_grad, state


class Trainer:
    """Trains a copy of `parameters` using truncated backpropagation through time and the Adam optimizer."""

    def __init__(self, config: NetworkConfig, parameters: np.ndarray) -> None:
        self._network = config
        self.parameters = parameters.copy()
        self._mean = np.zeros_like(parameters)
        self._variance = np.zeros_like(parameters)
        self._n_updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents. The last lane is padded by wrapping around to the start."""
        config = self._network
        batch_size = max(
            1, min(config.lanes, len(symbols) // (_MIN_UPDATES * config.window))
        )
        shape = batch_size, -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(stream, shape).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((config.hidden, batch_size), self.parameters.dtype)
        for start in range(0, len(inputs), config.window):
            window = slice(start, start + config.window)
            _, grad, state = window_gradient(
                config, self.parameters, inputs[window], targets[window], state
            )
            self._update(grad / (batch_size * config.window))

    def _update(self, grad: np.ndarray) -> None:
        self._n_updates += 1
        self._mean += (1 - _MOMENTUM) * (grad - self._mean)
        self._variance += (1 - _VARIANCE_DECAY) * (grad * grad - self._variance)
        bias_correction = math.sqrt(1 - _VARIANCE_DECAY**self._n_updates) / (
            1 - _MOMENTUM**self._n_updates
        )
        self.parameters -= (
            self._network.learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._variance) + _GUARD)
        )


def _embed(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Look up input embeddings and append a constant 1 for the bias. Returns shape (steps, hidden + 1, lanes)."""
    embedded = np.ones(
        (len(inputs), len(weights.embedding) + 1, inputs.shape[1]),
        weights.embedding.dtype,
    )
    embedded[:, :-1] = weights.embedding.take(inputs, axis=1).transpose(1, 0, 2)
    return embedded


def _forward(
    weights: Weights, embedded: np.ndarray, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[_StepCache]]:
    """Run the forward pass and return the hidden states, the final state and per-step caches for backpropagation.

    The hidden states have one row per token, with a constant 1 appended for the bias. A lane's state is reset
    wherever its input is `END_SYMBOL`, which is where a new document starts.
    """
    hidden_size = len(state)
    is_doc_start = inputs == END_SYMBOL
    # The sigmoid 1 / (1 + exp(-x)) is correct even if exp overflows. Negating the weights saves one pass per step.
    signs = np.repeat([-1, -1, 1], hidden_size).astype(state.dtype)[:, None]
    input_proj = (weights.input * signs) @ embedded
    recurrent_weights = weights.recurrent * signs
    states, caches = np.ones_like(embedded), []
    one = np.ones((), state.dtype)
    per_step = zip(
        input_proj[:, : 2 * hidden_size],
        input_proj[:, 2 * hidden_size :],
        states[:, :hidden_size],
        is_doc_start.any(axis=1).tolist(),
    )
    with np.errstate(over="ignore"):
        for gates, candidate, next_state, has_doc_start in per_step:
            prev_state = state * ~is_doc_start[len(caches)] if has_doc_start else state
            recurrent_proj = recurrent_weights.dot(prev_state)
            gates += recurrent_proj[: 2 * hidden_size]
            np.exp(gates, gates)
            gates += one
            np.divide(one, gates, gates)
            recurrent_proj = recurrent_proj[2 * hidden_size :]
            candidate += gates[hidden_size:] * recurrent_proj
            np.tanh(candidate, candidate)
            state = np.subtract(prev_state, candidate, next_state)
            state *= gates[:hidden_size]
            state += candidate
            caches.append((prev_state, gates, recurrent_proj, candidate))
    return states.transpose(0, 2, 1).reshape(-1, hidden_size + 1), state, caches


def _hierarchical_log_softmax(
    config: NetworkConfig,
    weights: Weights,
    hidden: np.ndarray,
    targets: np.ndarray,
    grads: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability, computed as log P(class) + log P(target | class).

    If `grads` is given, write the output layer gradients to it and also return the gradient with respect to `hidden`.
    """
    is_word = targets < config.n_word_symbols
    word_class, index_in_class = np.divmod(targets, config.class_size)
    classes = np.where(
        is_word, word_class, targets - config.n_word_symbols + config.word_classes
    )
    log_probs, grad_hidden = _grouped_log_softmax(
        weights.classes, [0, len(targets)], hidden, classes, grads and grads.classes
    )

    offsets = ragged.lengths_to_offsets(np.bincount(word_class[is_word])).tolist()
    class_order = np.argsort(classes.astype(np.uint16), kind="stable")[: offsets[-1]]
    grouped = hidden.take(class_order, axis=0), index_in_class[class_order]
    word_log_probs, grad_grouped = _grouped_log_softmax(
        weights.words, offsets, *grouped, grads and grads.words
    )
    log_probs[class_order] += word_log_probs
    if grads:
        grad_hidden[class_order] = grad_hidden.take(class_order, axis=0) + grad_grouped
    return log_probs, grad_hidden


def _grouped_log_softmax(
    layers: np.ndarray,
    offsets: list[int],
    hidden: np.ndarray,
    targets: np.ndarray,
    grad_layers: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target log probabilities, applying layer `i` to the tokens in `offsets[i]:offsets[i + 1]`."""
    groups = [slice(start, end) for start, end in pairwise(offsets)]
    projections = layers.transpose(0, 2, 1).copy()
    logits = np.empty((len(targets), layers.shape[1]), hidden.dtype)
    for layer, group in zip(projections, groups):
        np.dot(hidden[group], layer, logits[group])
    # Hidden states lie in [-1, 1], so the weights alone determine whether exp could overflow or a whole row underflow.
    bias = projections[:, -1]
    max_deviation = np.abs(projections[:, :-1]).sum(axis=1)
    if (
        max((bias + max_deviation).max(), -(bias - max_deviation).max(axis=1).min())
        > _SAFE_EXPONENT
    ):
        logits -= logits.max(axis=1, keepdims=True)
    target_indices = layers.shape[1] * np.arange(len(targets)) + targets
    log_probs = logits.take(target_indices)
    exp_logits = np.exp(logits, logits)
    normalizers = exp_logits @ np.ones(layers.shape[1], exp_logits.dtype)
    log_probs -= np.log(normalizers)
    if grad_layers is None:
        return log_probs, None

    exp_logits.ravel()[target_indices] -= normalizers
    scaled_hidden = hidden / normalizers[:, None]
    grad_hidden = np.empty_like(hidden[:, :-1], order="C")
    for layer, grad_layer, group in zip(layers[:, :, :-1].copy(), grad_layers, groups):
        np.dot(exp_logits[group].T, scaled_hidden[group], grad_layer)
        np.dot(exp_logits[group], layer, grad_hidden[group])
    grad_hidden /= normalizers[:, None]
    return log_probs, grad_hidden
