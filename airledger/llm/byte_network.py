"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution,
max pooling and a hidden layer to produce a logit. The text's probability is the sigmoid of the mean
logit across its chunks.

Max pooling ignores how often a pattern occurs, so bytes that repeat a recent sequence are replaced
with a dedicated repeat token, which the filters can learn to detect.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_FILTER_WIDTH = 8
_CHUNK_STRIDE = 128

# Chunks overlap just enough for the convolution to cover every window of bytes.
CHUNK_BYTES = _CHUNK_STRIDE + _FILTER_WIDTH - 1

_PADDING, _REPEAT = 256, 257
_EMBEDDING_SIZE = 4
_FILTERS = 32
_HIDDEN_UNITS = 16

# A byte is a repeat if it ends a 4-gram that also ended at most this many bytes earlier.
_REPEAT_WINDOW = 24

# Chunks per inference batch, sized so that the activations fit in the CPU cache.
_INFERENCE_BATCH_CHUNKS = 32

# Chunks per training micro-batch, regardless of the length of the texts in a step.
_TRAINING_BATCH_CHUNKS = 128


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into rows of :data:`CHUNK_BYTES`, aligning the last with its end. Only shorter texts are padded."""
    tokens = np.full(max(len(text), CHUNK_BYTES), _PADDING, np.uint16)
    tokens[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(tokens) - CHUNK_BYTES
    return sliding_window_view(tokens, CHUNK_BYTES)[
        [*range(0, last_start, _CHUNK_STRIDE), last_start]
    ]


def mask_repeats(chunks: np.ndarray) -> np.ndarray:
    """Replace repeats in UTF-8 chunks with the repeat token. Chunks are masked independently and padding is preserved."""
    ngrams = (
        sliding_window_view(chunks.astype(np.uint8), 4, axis=1)
        .view(np.uint32)[:, :, 0]
        .T
    )
    # The position-major layout compares all chunks at once for each offset. The fill value never occurs in UTF-8.
    padded = np.concatenate(
        [np.full(_REPEAT_WINDOW * len(chunks), 0xFFFF_FFFF, np.uint32), ngrams.ravel()]
    )
    shifted = sliding_window_view(padded, ngrams.size)[:: len(chunks)]
    is_repeat = (shifted[:-1] == shifted[-1]).any(axis=0).reshape(ngrams.shape).T
    masked = chunks.copy()
    ngram_ends = masked[:, -len(ngrams) :]
    ngram_ends[is_repeat & (ngram_ends != _PADDING)] = _REPEAT
    return masked


class ByteNetwork(NamedTuple):
    """The network's weights, or arrays of the same shapes such as gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Return a randomly initialized network that predicts 0.5 for every text."""
        fan_in = _FILTER_WIDTH * _EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.3, (_REPEAT + 1, _EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probability(self, text: bytes) -> float:
        """Return the probability of label 1, using all chunks of the text."""
        chunks = split_into_chunks(text)
        logit_sum = 0.0
        for start in range(0, len(chunks), _INFERENCE_BATCH_CHUNKS):
            pooled = self._responses(
                mask_repeats(chunks[start : start + _INFERENCE_BATCH_CHUNKS])
            ).max(axis=0)
            logit_sum += float(self._head(pooled)[1].sum())
        return float(_sigmoid(logit_sum / len(chunks)))

    def gradient(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy over texts, each given as an array of chunks."""
        chunks = np.concatenate(texts)
        chunk_counts = np.array([len(text) for text in texts])
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        split_indices = range(
            _TRAINING_BATCH_CHUNKS, len(chunks), _TRAINING_BATCH_CHUNKS
        )
        micro_batches = [
            self._strongest(mask_repeats(batch))
            for batch in np.split(chunks, split_indices)
        ]
        logits = np.concatenate(
            [self._head(pooled)[1] for _, pooled, _ in micro_batches]
        )

        error = _sigmoid(np.bincount(text_indices, logits) / chunk_counts) - labels
        d_logits = np.split(
            (error / chunk_counts / len(texts))[text_indices], split_indices
        )
        return ByteNetwork(
            *map(
                sum,
                zip(
                    *(
                        self._backward(*batch, grad)
                        for batch, grad in zip(micro_batches, d_logits)
                    )
                ),
            )
        )

    def _strongest(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunks, their max-pooled activations per filter, and the argmax positions."""
        activations = self._responses(chunks)
        return chunks, activations.max(axis=0), activations.argmax(axis=0)

    def _backward(
        self,
        chunks: np.ndarray,
        pooled: np.ndarray,
        argmax_positions: np.ndarray,
        d_logits: np.ndarray,
    ) -> ByteNetwork:
        hidden_activations, _ = self._head(pooled)
        d_preactivations = np.outer(d_logits, self.output) * (1 - hidden_activations**2)
        d_pooled = d_preactivations @ self.hidden.T

        # Max pooling routes each filter's gradient only to the bytes in its argmax window of each chunk.
        window_indices = argmax_positions[:, :, None] + np.arange(_FILTER_WIDTH)
        window_tokens = chunks[np.arange(len(chunks))[:, None, None], window_indices]
        inputs = self.embedding.take(window_tokens, axis=0).reshape(*pooled.shape, -1)
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        return ByteNetwork(
            np.column_stack(
                [
                    np.bincount(window_tokens.ravel(), grad, len(self.embedding))
                    for grad in d_inputs.T
                ]
            ),
            np.einsum("cfi,cf->if", inputs, d_pooled),
            pooled.T @ d_preactivations,
            d_preactivations.sum(axis=0),
            d_logits @ hidden_activations,
            d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (position, chunk, filter)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        inputs = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ].swapaxes(0, 1)
        return (inputs.reshape(-1, len(self.filters)) @ self.filters).reshape(
            _CHUNK_STRIDE, len(chunks), -1
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return hidden_activations, hidden_activations @ self.output + self.output_bias


def generate_training_batches(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch_size: int = 48,
    min_chunks: int = 2,
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield one batch of sampled text chunks and labels per step, covering every chunk at least once.

    Sampling is class-balanced so that the minority class is also learned, and any text that is never
    sampled is added once. Each text's chunks are then distributed across its occurrences.
    """
    classes = (labels >= 0.5).astype(int)
    sample_weights = 1 / np.bincount(classes)[classes]
    sample_indices = rng.choice(
        len(texts), steps * batch_size, p=sample_weights / sample_weights.sum()
    )
    sample_indices = rng.permutation(
        np.concatenate(
            [sample_indices, np.setdiff1d(np.arange(len(texts)), sample_indices)]
        )
    )
    chunk_counts = np.array([len(text) for text in texts])
    chunks_per_sample = np.minimum(
        np.maximum(-(-chunk_counts // np.bincount(sample_indices)), min_chunks),
        chunk_counts,
    )
    chunk_orders = [rng.permutation(count) for count in chunk_counts]
    offsets = np.zeros_like(chunk_counts)
    for batch in np.array_split(sample_indices, steps):
        samples = []
        for index in batch:
            if offsets[index] >= chunk_counts[index]:
                chunk_orders[index], offsets[index] = (
                    rng.permutation(chunk_counts[index]),
                    0,
                )
            samples.append(
                texts[index][
                    chunk_orders[index].take(
                        offsets[index] + np.arange(chunks_per_sample[index]),
                        mode="wrap",
                    )
                ]
            )
            offsets[index] += chunks_per_sample[index]
        yield samples, labels[batch]


def fit_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    learning_rate: float = 0.02,
    embedding_noise: float = 0.8,
) -> ByteNetwork:
    """Train with Adam on batches from :func:`generate_training_batches`, decaying the learning rate linearly to zero.

    Each step adds Gaussian noise to the embedding, scaled by ``embedding_noise`` times the embedding's
    standard deviation, to keep the filters from overfitting to the exact words of a few examples.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in enumerate(
        generate_training_batches(texts, labels, steps, rng) if texts else (), 1
    ):
        current_lr = learning_rate * (1 - (step - 1) / steps)
        noise = rng.standard_normal(network.embedding.shape, np.float32)
        noisy_network = network._replace(
            embedding=network.embedding
            + embedding_noise * network.embedding.std() * noise
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, noisy_network.gradient(*batch), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= (
                current_lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return network


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2
