"""Training of MLlib's perceptron on rows that stay sparse.

MLlib's own trainer keeps every row as a dense vector, which no longer fits into memory for
large tables. Here each step is one Spark job: tasks add up the gradients of their rows, one
batch at a time, and the driver moves the weights, whose number does not depend on the rows.
The result is an ordinary MLlib model.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Earlier steps from which the next direction is worked out.
REMEMBERED = 10


def loss_and_gradient(weights: np.ndarray, layers: list[int], inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The summed log loss of some rows, followed by how it changes with each weight.

    ``weights`` are in MLlib's order, for one hidden layer. Everything is worked out in the type of ``inputs``.
    """
    n_in, n_hidden, n_out = layers
    into, into_bias, out, out_bias = np.split(weights.astype(inputs.dtype), np.cumsum([n_in * n_hidden, n_hidden, n_hidden * n_out]))
    out = out.reshape(n_hidden, n_out)
    hidden = 1 / (1 + np.exp(-(inputs @ into.reshape(n_in, n_hidden) + into_bias)))
    scores = hidden @ out + out_bias
    scores -= scores.max(axis=1, keepdims=True)
    log_shares = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    right = (np.arange(len(labels)), labels.astype(np.intp))
    error = np.exp(log_shares)
    error[right] -= 1
    reached = error @ out.T * hidden * (1 - hidden)
    parts = [inputs.T @ reached, reached.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
    return np.concatenate([[-log_shares[right].sum()], *[part.ravel() for part in parts]])


def _mean_loss(rows: DataFrame, n: int, layers: list[int]) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """The mean loss over the ``n`` rows and its gradient, as a function of the weights.

    ``inputs`` holds the numbers of a row's inputs that are 1; ``label`` is its class.
    """

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray]:
        shared = rows.sparkSession.sparkContext.broadcast(weights)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value) + 1)
            for batch in batches:
                numbers, labels = batch.column("inputs"), batch.column("label").to_numpy()
                inputs = np.zeros((len(labels), layers[0]), np.float32)
                inputs[np.repeat(np.arange(len(labels)), numbers.value_lengths().to_numpy()), numbers.flatten().to_numpy()] = 1
                total += loss_and_gradient(shared.value, layers, inputs, labels)
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "value": total})

        sums = rows.mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        shared.destroy()
        total = np.zeros(len(weights) + 1)
        total[sums["place"].to_numpy()] = sums["value"].to_numpy() / n
        return total[0], total[1:]

    return measure


def _direction(gradient: np.ndarray, steps: deque) -> np.ndarray:
    """Where to go next by L-BFGS, from the last steps and the changes of the gradient that they brought."""
    direction, shares = -gradient, []
    for moved, changed in reversed(steps):
        shares.append(moved @ direction / (moved @ changed))
        direction = direction - shares[-1] * changed
    if steps:
        moved, changed = steps[-1]
        direction = direction * (moved @ changed) / (changed @ changed)
    for (moved, changed), share in zip(steps, reversed(shares)):
        direction = direction + (share - changed @ direction / (moved @ changed)) * moved
    return direction


def minimize(measure: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray, iterations: int, tolerance: float) -> np.ndarray:
    """Weights with a lower loss, after at most ``iterations`` steps of L-BFGS."""
    loss, gradient = measure(weights)
    steps: deque = deque(maxlen=REMEMBERED)
    for _ in range(iterations):
        direction = _direction(gradient, steps)
        size = 1.0 if steps else 1 / max(np.linalg.norm(direction), 1e-12)
        while True:
            new_weights = weights + size * direction
            new_loss, new_gradient = measure(new_weights)
            if new_loss <= loss + 1e-4 * size * (gradient @ direction):
                break
            size /= 2
            if size < 1e-6:
                return weights
        if (new_weights - weights) @ (new_gradient - gradient) > 0:
            steps.append((new_weights - weights, new_gradient - gradient))
        gained, weights, loss, gradient = loss - new_loss, new_weights, new_loss, new_gradient
        if gained <= tolerance * abs(loss):
            break
    return weights


def fit_perceptron(rows: DataFrame, classifier: MultilayerPerceptronClassifier) -> MultilayerPerceptronClassificationModel:
    """The model of ``classifier``, which has one hidden layer, for features that are all 0 or 1.

    ``rows`` are read once a step, so they should be a written table.
    """
    features, label = classifier.getFeaturesCol(), classifier.getLabelCol()
    sparse = rows.select(F.unwrap_udt(features)["indices"].alias("inputs"), F.col(label).alias("label"))
    # Without iterations, MLlib only draws the first weights, or wraps those that it is given.
    one = rows.limit(1)
    first = classifier.copy({classifier.maxIter: 0}).fit(one).weights.toArray()
    layers = classifier.getLayers()
    weights = minimize(_mean_loss(sparse, rows.count(), layers), first, classifier.getMaxIter(), classifier.getTol())
    return classifier.copy({classifier.maxIter: 0, classifier.initialWeights: Vectors.dense(weights)}).fit(one)
