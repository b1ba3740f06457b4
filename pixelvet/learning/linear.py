"""A trainable linear softmax classifier over pixels or feature vectors."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]

WEIGHT, BIAS = "head.weight", "head.bias"


def init_zero_parameters(num_inputs: int, num_classes: int) -> Parameters:
    """Return zero-initialised weights and biases."""
    return {WEIGHT: np.zeros((num_classes, num_inputs)), BIAS: np.zeros(num_classes)}


def compute_logits(parameters: Parameters, inputs: np.ndarray) -> np.ndarray:
    """Compute logits with one matrix-vector product per input, so results are bit-identical regardless of batching."""
    return (parameters[WEIGHT] @ inputs.reshape(len(inputs), -1, 1))[
        ..., 0
    ] + parameters[BIAS]


def compute_gradients(
    inputs: np.ndarray, logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Parameters:
    """Compute the sum of the per-sample cross-entropy gradients, weighted by ``weights``."""
    logit_grads = (
        np.exp(log_softmax(logits)) - (labels[:, None] == np.arange(logits.shape[1]))
    ) * weights[:, None]
    return {WEIGHT: logit_grads.T @ inputs, BIAS: logit_grads.sum(axis=0)}


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log-probabilities for each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
