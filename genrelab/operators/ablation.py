"""How a Naive Bayes model does without each of its features.

The features count as independent, so a film's score without one is its
whole score less that feature's part. One pass over the films judges all
reduced models, and none has to be fitted again.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bayes import GaussianModel


def correct_without_each(z: DataFrame, model: GaussianModel, label: str = "main_genre") -> DataFrame:
    """(feature, n, correct): rows, and how many are predicted correctly without the feature; with all where it is NULL.

    z has the model's features, transformed, and the true class in label.
    The earlier class wins exact ties. An empty table gives no rows.
    """
    names = [*model.features, None]

    def judge(batches):
        for batch in batches:
            truth = np.array([model.classes.index(c) if c in model.classes else -1 for c in batch.column(0).to_pylist()], dtype=int)
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]])[:, None, :]
            parts = np.nan_to_num((x - model.mean) ** 2 / model.var + np.log(2 * np.pi * model.var), nan=0.0) / -2  # rows x classes x features
            whole = np.log(model.prior) + parts.sum(axis=2)
            scores = np.concatenate([whole[:, :, None] - parts, whole[:, :, None]], axis=2)
            correct = (scores.argmax(axis=1) == truth[:, None]).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"feature": names, "n": [len(truth)] * len(names), "correct": correct.tolist()})

    counts = z.select(label, *model.features).mapInArrow(judge, "feature string, n long, correct long")
    return counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
