"""A small character-level CNN (Kim, 2014) that classifies candidates as secret or benign.

The candidate and its context use separate character embedding tables. A convolutional layer is
followed by max and mean pooling, which feed a single logistic output unit.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millrace.errors import SettingsError
from millrace.llm.secret_patterns import CHARS_AFTER, CHARS_BEFORE, Finding

# Longer candidates are split into chunks that each include the context; their logits are averaged.
_CANDIDATE_CHARS = 36
_INPUT_WINDOW_CHARS = CHARS_BEFORE + _CANDIDATE_CHARS + CHARS_AFTER

_WIDTH, _FILTERS = 5, 32
_STEPS, _BATCH, _LEARNING_RATE = 600, 48, 0.02
_INFERENCE_BATCH_SIZE = 1024
_CALIBRATION_SHARE = 0.25


class Network(NamedTuple):
    """Network weights. Also used to hold gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> "Network":
        """Initialise random weights, basing the embeddings on character-class features."""
        char_features = [
            (
                c.isupper(),
                c.islower(),
                c.isdigit(),
                c.isspace(),
                c in "aeiou",
                c in "._-/",
                is_candidate,
                0,
            )
            for is_candidate in (False, True)
            for c in map(chr, range(128))
        ]
        fan_in = _WIDTH * len(char_features[0])
        weights = (
            np.array(char_features) + rng.normal(0, 0.2, np.shape(char_features)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            np.zeros(_FILTERS),
            rng.normal(0, 0.1, 2 * _FILTERS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        return self._activations(chunks)[-1]

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradients of the mean cross-entropy loss."""
        patches, activations, pooled, logits = self._activations(chunks)
        grad_logits = ((_sigmoid(logits) - labels) / len(chunks)).astype(logits.dtype)
        grad_max, grad_mean = np.split(np.outer(grad_logits, self.output), 2, axis=1)
        n_positions = activations.shape[1]
        grad_activations = np.repeat(
            grad_mean[:, None] / n_positions, n_positions, axis=1
        )
        max_indices = (
            np.arange(len(chunks))[:, None],
            activations.argmax(axis=1),
            np.arange(_FILTERS),
        )
        grad_activations[max_indices] += grad_max
        grad_activations *= activations > 0
        grad_patches = (grad_activations @ self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        chars = _windows(chunks).ravel()
        grad_embedding = [
            np.bincount(chars, grad, len(self.embedding)) for grad in grad_patches.T
        ]
        return Network(
            np.transpose(grad_embedding),
            (patches.mT @ grad_activations).sum(axis=0),
            grad_activations.sum(axis=(0, 1)),
            pooled.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _activations(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        # A small matmul per chunk stays single-threaded, whereas one large one would spawn threads.
        patches = self.embedding.take(_windows(chunks), axis=0)
        patches = patches.reshape(len(chunks), -1, len(self.filters))
        activations = np.maximum(patches @ self.filters + self.filter_bias, 0)
        pooled = np.hstack([activations.max(axis=1), activations.mean(axis=1)])
        return patches, activations, pooled, pooled @ self.output + self.output_bias


class SecretModel(NamedTuple):
    """A network with its Platt scaling coefficients and decision threshold."""

    network: Network
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the calibrated probability that each finding is a secret."""
        return _sigmoid(
            self.slope * _mean_logits(self.network, *encode(findings)) + self.intercept
        )


def fit_secret_model(
    findings: Sequence[Finding], is_secret: Sequence[bool], min_recall: float, seed: int
) -> SecretModel:
    """Train on three quarters of the findings and calibrate on the rest (Platt, 1999).

    Selects the highest threshold that achieves ``min_recall`` on the holdout set.
    """
    labels = np.array(is_secret, bool)
    rng = np.random.default_rng(seed)
    is_holdout = rng.random(len(labels)) < _CALIBRATION_SHARE
    if not 0 < min_recall <= 1 or len(set(zip(is_holdout, labels))) < 4:
        raise SettingsError(
            "Give several findings of either label, and a recall in (0, 1]"
        )
    chunks, finding_ids = encode(findings)
    network = _train(
        chunks[~is_holdout[finding_ids]],
        labels[finding_ids][~is_holdout[finding_ids]],
        rng,
    )
    logits = _mean_logits(network, chunks, finding_ids)[is_holdout]
    slope, intercept = _calibrate(logits, labels[is_holdout])
    secret_probs = np.sort(_sigmoid(slope * logits[labels[is_holdout]] + intercept))
    threshold = secret_probs[-math.ceil(min_recall * len(secret_probs))]
    return SecretModel(network, slope, intercept, float(threshold))


def encode(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return character-code chunks covering every candidate, and each chunk's finding index."""
    chunks, finding_ids = [], []
    candidate_code_table = bytes(range(128, 256)) * 2
    for i, finding in enumerate(findings):
        before, candidate, after = (part.encode("ascii", "replace") for part in finding)
        before = before[-CHARS_BEFORE:]
        last_start = max(len(candidate) - _CANDIDATE_CHARS, 0)
        for start in [*range(0, last_start, _CANDIDATE_CHARS), last_start]:
            codes = candidate[start : start + _CANDIDATE_CHARS].translate(
                candidate_code_table
            )
            chunks.append(
                (before + codes + after[:CHARS_AFTER]).center(
                    _INPUT_WINDOW_CHARS, b"\0"
                )
            )
            finding_ids.append(i)
    return np.frombuffer(b"".join(chunks), np.uint8).reshape(
        -1, _INPUT_WINDOW_CHARS
    ), np.array(finding_ids)


def _train(chunks: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> Network:
    """Train with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    network = Network.initial(rng)
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(chunks), size=_BATCH)
        gradients = network.gradients(chunks[batch], labels[batch])
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method. Label smoothing keeps coefficients finite."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    for _ in range(30):
        fitted = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (fitted - targets))
    return float(coefs[0]), float(coefs[1])


def _mean_logits(
    network: Network, chunks: np.ndarray, finding_ids: np.ndarray
) -> np.ndarray:
    batches = np.split(
        chunks, range(_INFERENCE_BATCH_SIZE, len(chunks), _INFERENCE_BATCH_SIZE)
    )
    logits = np.concatenate([network.logits(batch) for batch in batches])
    return np.bincount(finding_ids, logits) / np.bincount(finding_ids)


def _windows(chunks: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(chunks, _WIDTH, axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
