"""A small recurrent network that reads texts word by word, trained across the cluster.

The network keeps a state of ``STATE`` numbers. With each word it fades the state, each number
by a learned share, and adds the word's learned embedding; an output layer turns the last
state into a probability. The order of the words therefore matters, which it does not for
word counts.

Every training step is one Spark job: tasks work out the gradients of their rows, Spark sums
them by weight, and the driver moves the weights. Training rows stay where they are, and the
number of weights does not depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words share this many embeddings, by hash.
EMBEDDINGS = 4096
STATE = 8
STEPS = 30
LEARNING_RATE = 0.1
# Pull of the embeddings towards zero, which keeps rare words from being learned by heart.
SHRINKAGE = 1e-4


def word_numbers(words: Column | str) -> Column:
    """The embedding number of each word; null words are an empty sequence."""
    numbers = F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(EMBEDDINGS)).cast("int"))
    return F.coalesce(numbers, F.expr("cast(array() as array<int>)"))


def _layers(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Views of the embeddings, the fading, the output layer and its bias."""
    embeddings, fading, output, bias = np.split(weights, np.cumsum([EMBEDDINGS * STATE, STATE, STATE]))
    return embeddings.reshape(EMBEDDINGS, STATE), fading, output, bias


def _first_weights(seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    weights = draw.normal(0, 0.1, EMBEDDINGS * STATE + 2 * STATE + 1)
    _, fading, output, bias = _layers(weights)
    fading[:], output[:], bias[:] = np.linspace(-1, 3, STATE), draw.normal(0, 0.5, STATE), 0
    return weights


class _Reading:
    """The network's pass over some sequences, kept for the gradients.

    It goes through all words once for each number of the state, so that what it looks up stays in the processor's cache.
    """

    def __init__(self, weights: np.ndarray, sequences: pa.ListArray | list[np.ndarray]):
        if not isinstance(sequences, pa.ListArray):
            sequences = pa.array(sequences, pa.list_(pa.int32()))
        embeddings, fading, self.output, bias = _layers(weights)
        lengths = sequences.value_lengths().to_numpy()
        # As the type that numpy indexes with, which spares a conversion at each look-up.
        self.words = sequences.flatten().to_numpy().astype(np.intp)
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.words_after = np.cumsum(lengths, dtype=np.intp)[self.owner] - 1 - np.arange(len(self.owner))
        self.kept = 1 / (1 + np.exp(-fading))
        self.left = self.kept[:, None] ** np.arange(lengths.max(initial=0))
        self.added = [e[self.words] * left[self.words_after] for e, left in zip(np.ascontiguousarray(embeddings.T), self.left)]
        self.state = np.tanh(np.stack([np.bincount(self.owner, added, len(lengths)) for added in self.added], axis=1))
        self.probability = 1 / (1 + np.exp(-(self.state @ self.output + bias)))

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """How the summed log loss changes with each weight."""
        error = self.probability - labels
        changes = error[:, None] * self.output * (1 - self.state**2)
        embeddings, fading = np.empty((EMBEDDINGS, STATE)), np.empty(STATE)
        for i, change in enumerate(np.ascontiguousarray(changes.T)):
            reached = change[self.owner]
            fading[i] = (reached * self.added[i] * self.words_after).sum() * (1 - self.kept[i])
            embeddings[:, i] = np.bincount(self.words, reached * self.left[i][self.words_after], EMBEDDINGS)
        return np.concatenate([embeddings.ravel(), fading, self.state.T @ error, [error.sum()]])


def _summed_gradient(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The gradient over all ``rows`` (``sequence``, ``label``)."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value))
        for batch in batches:
            total += _Reading(shared.value, batch.column("sequence")).gradient(batch.column("label").to_numpy())
        moved = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"weight": pa.array(moved, pa.int32()), "gradient": total[moved]})

    parts = rows.select("sequence", "label").mapInArrow(partial, "weight int, gradient double")
    sums = parts.groupBy("weight").agg(F.sum("gradient").alias("gradient")).toArrow()
    shared.destroy()
    gradient = np.zeros(len(weights))
    gradient[sums["weight"].to_numpy()] = sums["gradient"].to_numpy()
    return gradient


def fit_network(rows: DataFrame, steps: int = STEPS, seed: int = 42) -> np.ndarray:
    """Weights learned from ``sequence`` (word numbers) and ``label`` (0.0 or 1.0), with Adam.

    ``rows`` are read once a step, so they should be a written table. Without rows, the
    weights stay as drawn.
    """
    weights, n = _first_weights(seed), rows.count()
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1 if n else 1):
        gradient = _summed_gradient(rows, weights) / n
        _layers(gradient)[0][:] += SHRINKAGE * _layers(weights)[0]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights = weights - LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def probability(weights: np.ndarray, sequence: Column | str) -> Column:
    """The network's probability of label 1 for each sequence of word numbers."""

    @F.pandas_udf("double")
    def read(sequences: pd.Series) -> pd.Series:
        return pd.Series(_Reading(weights, list(sequences)).probability)

    return read(sequence)


def save_network(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Write the weights as a Parquet table of one file."""
    table = pa.table({"number": pa.array(range(len(weights)), pa.int32()), "weight": weights})
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_network(spark: SparkSession, path: str) -> np.ndarray:
    return spark.read.parquet(path).orderBy("number").toArrow()["weight"].to_numpy()
