"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a text.

Input is an array of byte values with shape `(steps, sequences)`, padded with `PAD`. Given the
byte's three embeddings `x` and the previous hidden state `h`, each direction computes:

    update, reset = gate(x[0] + h @ U[0]), gate(x[1] + h @ U[1])      gate(a) = (1 + tanh a) / 2
    candidate = tanh(x[2] + reset * (h @ U[2]))
    h = h + update * (candidate - h)

The `PAD` embeddings stay zero, so the backward direction's state is still zero after the padding.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights or their gradients. Axis 0 of every array except `bias` is the direction."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def random(
        hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        embedding = sample_normal(0.3, 2, 3, PAD + 1, hidden_size)
        # Initialize update gates nearly closed so long-range gradients flow from the first step.
        embedding[:, 0] -= 0.7
        embedding[:, :, PAD] = 0
        recurrent = sample_normal(
            0.3 / hidden_size**0.5, 2, 3, hidden_size, hidden_size
        )
        return ByteGru(
            embedding,
            recurrent,
            sample_normal(0.1, 2, num_classes, hidden_size),
            sample_normal(0, num_classes, 1),
        )

    def probabilities(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape `(steps, classes, sequences)`, zero at padding."""
        caches = [
            self._run(direction, byte_ids[order])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._classify(byte_ids, caches)

    def gradients(self, byte_ids: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Return the gradients of the mean per-byte cross-entropy, given one label per sequence."""
        caches = [
            list(self._run(direction, byte_ids[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        mask = byte_ids != PAD
        d_logits = self._classify(byte_ids, caches)
        d_logits[:, labels, np.arange(len(labels))] -= mask
        d_logits /= max(np.count_nonzero(mask), 1)
        direction_grads = [
            self._backpropagate(
                direction, byte_ids[order], caches[direction], d_logits[order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return ByteGru(
            *map(np.stack, zip(*direction_grads)), d_logits.sum(axis=(0, 2))[:, None]
        )

    def _run(self, direction: int, byte_ids: np.ndarray) -> Iterator[_StepCache]:
        embedding = self.embedding[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((byte_ids.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for step_ids in byte_ids:
            prev_state = state
            inputs = embedding.take(step_ids, axis=1)
            hidden_proj = prev_state @ recurrent
            gates, candidate = inputs[:2], inputs[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = candidate - prev_state
            state *= gates[0]
            state += prev_state
            yield _StepCache(prev_state, gates, hidden_proj[2], candidate, state)

    def _classify(
        self, byte_ids: np.ndarray, caches: list[Iterable[_StepCache]]
    ) -> np.ndarray:
        scores = np.tile(self.bias, (len(byte_ids), 1, byte_ids.shape[1]))
        for output, order, cache in zip(self.output, _DIRECTIONS, caches):
            for score, step in zip(scores[order], cache):
                score += output @ step.state.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (byte_ids != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores

    def _backpropagate(
        self,
        direction: int,
        byte_ids: np.ndarray,
        cache: list[_StepCache],
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through time and return one direction's three weight gradients."""
        d_recurrent, d_output = map(
            np.zeros_like, (self.recurrent[direction], self.output[direction])
        )
        d_inputs = np.empty((3, len(cache), *cache[0].state.shape), d_logits.dtype)
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        d_state = np.zeros_like(cache[0].state)
        for t in reversed(range(len(cache))):
            prev_state, (update, reset), hidden_proj, candidate, state = cache[t]
            d_output += d_logits[t] @ state
            d_state += d_logits[t].T @ self.output[direction]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_inputs[:, t] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.T @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        unique_ids = np.setdiff1d(byte_ids, PAD)
        one_hot = (unique_ids[:, None] == byte_ids.ravel()).astype(d_logits.dtype)
        d_embedding = np.zeros_like(self.embedding[direction])
        d_embedding[:, unique_ids] = one_hot @ d_inputs.reshape(3, byte_ids.size, -1)
        return d_embedding, d_recurrent, d_output


def train(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, one `(byte_ids, labels)` batch per learning rate."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        for weights, grad, m, v in zip(
            network, network.gradients(*batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            weights -= lr * m / (1 - 0.9**step) / denominator
