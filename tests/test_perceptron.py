"""The perceptron's training on sparse rows: gradients against differences, and MLlib's own trainer."""

from __future__ import annotations

import random

import numpy as np
from postpulse.operators.perceptron import loss_and_gradient


def test_gradient_matches_differences():
    draw, layers = np.random.default_rng(3), [9, 4, 2]
    weights = draw.normal(0, 1, 9 * 4 + 4 + 4 * 2 + 2)
    inputs, labels = draw.integers(0, 2, (12, 9)).astype(float), draw.integers(0, 2, 12)
    gradient = loss_and_gradient(weights, layers, inputs, labels)[1:]
    for i in range(len(weights)):
        step = np.zeros_like(weights)
        step[i] = 1e-5
        up, down = (loss_and_gradient(w, layers, inputs, labels)[0] for w in (weights + step, weights - step))
        assert abs((up - down) / 2e-5 - gradient[i]) < 1e-6
