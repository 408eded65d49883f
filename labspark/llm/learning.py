"""What the text classifiers share: a bounded sample, fitting in one task, calibration."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.llm.common import texts
from labspark.session import ship_package


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of all ids that labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` documents labelled 0 or 1 and not held out.

    The sample is drawn by a hash of the id from the label table alone, so it is the
    same in every run, small enough to broadcast, and no other text is moved."""
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select(F.col("doc_id").alias("sampled"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    docs = texts(docs)
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["sampled"]).select("text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[str], np.ndarray], object]) -> bytes:
    """The pickled result of ``fit(texts, labels)`` on a bounded sample, run on one executor."""
    ship_package(sample.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *frames]).sort_values(["text", "label"])
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows["text"].tolist(), rows["label"].to_numpy(float)))]})

    return bytes(sample.repartition(1).mapInPandas(run, "model binary").first()[0])


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression on the columns of ``x`` and a constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    # one imagined example of each class keeps the constant finite when a class is missing
    x, y, weight = np.vstack([x, w, w]), np.append(y, [0, 1]), np.append(np.ones(len(y)), [0.5, 0.5])
    x[-2:, -1] = 1
    penalty = np.full(len(w), ridge)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (weight * (y - p)) - penalty * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.asarray(x) @ w[:-1] + w[-1], -500, 500)))
