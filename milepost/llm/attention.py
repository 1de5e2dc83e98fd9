"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of rows in the instance matrix and has one label. Each instance is encoded, a sigmoid
gate and a tanh filter over the encoding determine its attention weight, and the pooled encoding is classified.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from milepost.llm.arrays import (
    ragged_indices,
    logistic,
    lengths_to_offsets,
    parent_indices,
)

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_STEP = 64
# The learning rate decays linearly to zero over the training steps.
STEPS = 800
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Adam's decay rates for the first and second moments of the gradient.
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999


class Network(NamedTuple):
    """Network parameters. Each layer is a weight matrix whose last row is its bias."""

    encoder: np.ndarray
    filter: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray


class Activations(NamedTuple):
    encoded: np.ndarray
    filtered: np.ndarray
    gates: np.ndarray
    shares: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


def init_network(num_features: int, rng: np.random.Generator) -> Network:
    """Initialise a network that predicts a probability of 0.5 for every bag."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(scale=0.5 / np.sqrt(fan_in), size=(fan_in + 1, fan_out))

    gated_layers = (init_layer(ENCODING_SIZE, ATTENTION_SIZE) for _ in range(2))
    return Network(
        init_layer(num_features, ENCODING_SIZE),
        *gated_layers,
        init_layer(ATTENTION_SIZE, 1),
        0 * init_layer(ENCODING_SIZE, 1),
    )


def forward(
    network: Network, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run a forward pass over bags of the given sizes. Bags must be non-empty."""
    starts = lengths_to_offsets(bag_sizes)[:-1]
    bag_ids = parent_indices(bag_sizes)
    encoded = np.tanh(_apply_linear(network.encoder, instances))
    filtered = np.tanh(_apply_linear(network.filter, encoded))
    gates = logistic(_apply_linear(network.gate, encoded))
    attn_scores = _apply_linear(network.attention, filtered * gates)
    attn_weights = np.exp(
        attn_scores - np.maximum.reduceat(attn_scores, starts)[bag_ids]
    )
    attn_weights /= np.add.reduceat(attn_weights, starts)[bag_ids]
    pooled = np.add.reduceat(attn_weights * encoded, starts)
    return Activations(
        encoded,
        filtered,
        gates,
        attn_weights,
        pooled,
        logistic(_apply_linear(network.classifier, pooled))[:, 0],
    )


def compute_gradients(
    network: Network, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Network:
    """Return the gradient of the bags' mean cross-entropy loss with respect to each layer."""
    encoded, filtered, gates, attn_weights, pooled, probabilities = forward(
        network, instances, bag_sizes
    )
    bag_ids = parent_indices(bag_sizes)
    d_logits = ((probabilities - labels) / len(labels))[:, None]
    d_pooled = (d_logits @ network.classifier[:-1].T)[bag_ids]
    d_scores = attn_weights * (d_pooled * (encoded - pooled[bag_ids])).sum(
        axis=1, keepdims=True
    )
    d_product = d_scores @ network.attention[:-1].T
    d_filter = d_product * gates * (1 - filtered**2)
    d_gate = d_product * filtered * gates * (1 - gates)
    d_encoded = (
        attn_weights * d_pooled
        + d_filter @ network.filter[:-1].T
        + d_gate @ network.gate[:-1].T
    )
    inputs = (instances, encoded, encoded, filtered * gates, pooled)
    deltas = (d_encoded * (1 - encoded**2), d_filter, d_gate, d_scores, d_logits)
    return Network(
        *(
            np.vstack([x.T @ delta, delta.sum(axis=0)])
            for x, delta in zip(inputs, deltas)
        )
    )


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    seed: int = 0,
) -> Network:
    """Fit a network with Adam, sampling bags in proportion to their `weights`."""
    rng = np.random.default_rng(seed)
    network = init_network(instances.shape[1], rng)
    offsets = lengths_to_offsets(bag_sizes)
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in network]
    for step in range(1, STEPS + 1) if len(labels) else ():
        batch = rng.choice(len(labels), BAGS_PER_STEP, p=weights / weights.sum())
        bag_indices, positions = ragged_indices(bag_sizes[batch])
        grads = compute_gradients(
            network,
            instances[offsets[batch][bag_indices] + positions],
            bag_sizes[batch],
            labels[batch],
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - SQUARE_MOMENTUM**step)
            / (1 - MOMENTUM**step)
        )
        for layer, grad, (first_moment, second_moment) in zip(network, grads, moments):
            grad[:-1] += WEIGHT_DECAY * layer[:-1]
            first_moment += (1 - MOMENTUM) * (grad - first_moment)
            second_moment += (1 - SQUARE_MOMENTUM) * (grad**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _apply_linear(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]
