"""The recurrent network: gradients against differences, word order, saved weights."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postpulse.operators import sequence_network as network
from postpulse.sources import runs


def test_gradient_matches_differences():
    draw = np.random.default_rng(5)
    weights = network._first_weights(1)
    sequences = [draw.integers(0, 20, n) for n in (0, 1, 4, 9)]
    labels = np.array([1.0, 0.0, 1.0, 0.0])

    def loss(w):
        p = network._Reading(w, sequences).probability
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).sum()

    gradient = network._Reading(weights, sequences).gradient(labels)
    for i in [*range(0, 160, 7), *range(len(weights) - 17, len(weights))]:
        step = np.zeros_like(weights)
        step[i] = 1e-5
        assert abs((loss(weights + step) - loss(weights - step)) / 2e-5 - gradient[i]) < 1e-6


def test_arrow_lists_are_read_as_they_are():
    """Sequences in the form in which Spark hands them to a task, also as a part of a longer batch."""
    draw = np.random.default_rng(6)
    weights = network._first_weights(1)
    sequences = [draw.integers(0, network.EMBEDDINGS, n).astype(np.int32) for n in (3, 0, 7, 1, 0)]
    batch, labels = pa.array(sequences, pa.list_(pa.int32())), np.array([1.0, 0.0, 1.0, 0.0, 1.0])
    for some in (slice(0, 5), slice(1, 4), slice(4, 5), slice(0, 0)):
        want = network._Reading(weights, sequences[some]).gradient(labels[some])
        assert np.array_equal(network._Reading(weights, batch[some]).gradient(labels[some]), want)


def made_up_examples(spark, n=600):
    """Made-up word lists with one good and one bad word; the later one decides, so that only order tells."""
    draw = random.Random(2)
    rows = []
    for i in range(n):
        words = [f"w{draw.randrange(50)}" for _ in range(draw.randrange(2, 12))]
        first, last = sorted(draw.sample(range(len(words)), 2))
        words[first], words[last] = "good", "bad"
        rows += [(i, words, 0), (i, words[::-1], 1)]
    return spark.createDataFrame(rows, "id long, words array<string>, label int")


def test_no_examples(spark):
    rows = spark.createDataFrame([], "sequence array<int>, label double")
    assert np.array_equal(network.fit_network(rows), network._first_weights(42))
    assert rows.select(F.max(network.probability(network._first_weights(42), "sequence"))).first()[0] is None
