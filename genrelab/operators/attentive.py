"""A text classifier that pays attention: pieces are weighed, averaged, and read by a small neural network.

Trained by synchronous gradient descent. Each step sums the gradients of one
share of the table over all tasks, so a step costs one Spark job however many
rows there are, and only sums as large as the model reach the Spark driver.

All parameters are rows of one matrix: an embedding for each piece, then the
query that weighs pieces, the hidden layer with its offset, and the output
layer (one row for each class) with its own.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 32
EPOCHS, STEPS = 8, 6
RATE, WARM_UP, MOST_NORM, DECAY = 0.03, 0.1, 1.0, 0.02
AT_ONCE = 1024  # rows that a task reads at once, which bounds its memory


def new_parameters(pieces: int, classes: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parameters = rng.normal(0, 0.1, (pieces + 1 + WIDTH + 1 + classes + 1, WIDTH))
    parameters[pieces + 1:pieces + 1 + WIDTH] += np.eye(WIDTH)
    return parameters


class Network:
    """The parts of a parameter matrix, and what follows from them for rows of piece ids."""

    def __init__(self, parameters: np.ndarray, classes: int):
        self.classes, self.pieces = classes, len(parameters) - WIDTH - classes - 3
        self.places = np.cumsum([0, self.pieces, 1, WIDTH, 1, classes, 1])
        self.embedding, query, self.hidden, offset, self.output, last = (parameters[a:b] for a, b in zip(self.places, self.places[1:]))
        self.query, self.offset, self.last = query[0], offset[0], last[0, :classes]

    def forward(self, ids: np.ndarray, read: np.ndarray) -> tuple:
        """(attention, mean, hidden values, probabilities) of rows of ids; only those marked in read count."""
        pieces = self.embedding[ids]
        score = np.where(read, np.einsum("bld,d->bl", pieces, self.query), -np.inf)
        weight = np.exp(score - score.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        mean = np.einsum("bl,bld->bd", weight, pieces)
        hidden = np.maximum(np.einsum("bd,dh->bh", mean, self.hidden) + self.offset, 0)
        scores = np.einsum("bh,ch->bc", hidden, self.output) + self.last
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        return weight, mean, hidden, chance / chance.sum(axis=1, keepdims=True)

    def gradient(self, ids: np.ndarray, read: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
        """The summed gradient of the loss, shaped like the parameters, and the summed loss."""
        weight, mean, hidden, chance = self.forward(ids, read)
        rows = np.arange(len(ids))
        loss = -np.log(np.maximum(chance[rows, label], 1e-12)).sum()
        out = chance.copy()
        out[rows, label] -= 1
        total = np.zeros((self.places[-1], WIDTH))
        embedding, query, layer, offset, output, last = (total[a:b] for a, b in zip(self.places, self.places[1:]))
        output += out.T @ hidden
        last[0, :self.classes] = out.sum(axis=0)
        back = (out @ self.output) * (hidden > 0)
        layer += mean.T @ back
        offset[0] = back.sum(axis=0)
        to_mean = back @ self.hidden.T
        pieces = self.embedding[ids]
        to_weight = np.einsum("bld,bd->bl", pieces, to_mean)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        query[0] = np.einsum("bl,bld->d", to_score, pieces)
        np.add.at(embedding, ids[read], (weight[..., None] * to_mean[:, None] + to_score[..., None] * self.query)[read])
        return total, float(loss)


def readable(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Which pieces count: all in the mask but the end. The start does, so that an empty text has something to read."""
    return (mask > 0) & (np.arange(ids.shape[1]) < mask.sum(axis=1, keepdims=True) - 1)


def summed_gradient(rows: DataFrame, parameters: np.ndarray, classes: int) -> tuple[np.ndarray, float, int]:
    """(gradient, loss, number) summed over rows (input_ids, attention_mask, label). Each task sends the parameter rows that it touched."""
    columns = [f"g{i}" for i in range(WIDTH)]

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, total, facts = Network(parameters, classes), np.zeros_like(parameters), np.zeros(WIDTH)
        for frame in frames:
            for i in range(0, len(frame), AT_ONCE):
                some = frame.iloc[i:i + AT_ONCE]
                ids, mask = np.stack(some["input_ids"].to_list()), np.stack(some["attention_mask"].to_list())
                found, loss = network.gradient(ids, readable(ids, mask), some["label"].to_numpy())
                total += found
                facts[:2] += loss, len(some)
        touched = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(np.vstack([facts, total[touched]]), columns=columns).assign(row=np.append(-1, touched))

    parts = rows.select("input_ids", "attention_mask", "label").mapInPandas(work, ", ".join(f"{c} double" for c in columns) + ", row int")
    found = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().set_index("row")
    gradient = np.zeros_like(parameters)
    facts = found.loc[-1].to_numpy()
    found = found.drop(index=-1)
    gradient[found.index.to_numpy()] = found.to_numpy()
    return gradient, facts[0], int(facts[1])


class Descent:
    """Adam with a rate that warms up and then falls, and steps of limited length. `state` is all it takes to go on."""

    def __init__(self, parameters: np.ndarray, steps: int):
        self.steps, self.state = steps, {"parameters": parameters, "mean": np.zeros_like(parameters), "square": np.zeros_like(parameters)}

    def step(self, number: int, gradient: np.ndarray) -> None:
        gradient = gradient * min(1.0, MOST_NORM / max(np.linalg.norm(gradient), 1e-12))
        s, t = self.state, number + 1
        s["mean"] = 0.9 * s["mean"] + 0.1 * gradient
        s["square"] = 0.98 * s["square"] + 0.02 * gradient ** 2
        warm = max(1, int(WARM_UP * self.steps))
        rate = RATE * min(t / warm, (self.steps - number) / max(1, self.steps - warm))
        move = s["mean"] / (1 - 0.9 ** t) / (np.sqrt(s["square"] / (1 - 0.98 ** t)) + 1e-8)
        s["parameters"] = s["parameters"] - rate * (move + DECAY * s["parameters"])


def train(share: Callable[[int], DataFrame], parameters: np.ndarray, classes: int, epochs: int = EPOCHS, steps: int = STEPS,
          saved: tuple[int, dict] | None = None, save: Callable[[int, dict, float], None] = lambda *_: None) -> np.ndarray:
    """Trained parameters. share(i) is the i-th of `steps` shares of the rows.

    After each epoch, save gets its number, the state and the mean loss;
    training goes on behind the epoch of a saved state.
    """
    descent, first = Descent(parameters, epochs * steps), 0
    if saved:
        first, descent.state = saved[0] + 1, saved[1]
    for epoch in range(first, epochs):
        losses = number = 0
        for i in range(steps):
            gradient, loss, n = summed_gradient(share(i), descent.state["parameters"], classes)
            if n:
                descent.step(epoch * steps + i, gradient / n)
                losses, number = losses + loss, number + n
        save(epoch, descent.state, losses / max(1, number))
    return descent.state["parameters"]


def attended(network: Network, ids: pd.Series, mask: pd.Series) -> pd.DataFrame:
    """probs and weights of encoded rows, read AT_ONCE at a time."""
    probs, weights = [], []
    for i in range(0, len(ids), AT_ONCE):
        some, marks = (np.stack(column.iloc[i:i + AT_ONCE].to_list()) for column in (ids, mask))
        weight, _, _, chance = network.forward(some, readable(some, marks))
        probs += list(chance.round(9))
        weights += list(weight.round(9))
    return pd.DataFrame({"probs": probs, "weights": weights})


def with_attention(df: DataFrame, parameters: np.ndarray, classes: int) -> DataFrame:
    """Adds probs and weights, the attention to each place of input_ids, to encoded rows."""
    def read(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        network = Network(parameters, classes)
        for ids, mask in frames:
            yield attended(network, ids, mask)

    scored = F.pandas_udf(read, "probs array<double>, weights array<double>")
    return df.withColumn("_read", scored("input_ids", "attention_mask")).select(*df.columns, "_read.*")


def attention_map(df: DataFrame) -> DataFrame:
    """The weights of with_attention as an exported attention table: one layer, one head, seen from the first position."""
    places = df.select("row_id", "attention_mask", F.posexplode(F.arrays_zip("input_ids", "weights")).alias("key_pos", "at"))
    zero = F.lit(0).cast("int")
    return places.where(F.get("attention_mask", F.col("key_pos")) == 1).select(
        "row_id", zero.alias("layer"), zero.alias("head"), zero.alias("query_pos"), "key_pos", F.col("at.input_ids").alias("token_id"), F.col("at.weights").alias("weight"))
