"""Text quality by a support vector machine on Naive Bayes features.

A document is a set of n-grams: its words, and runs of up to three word shapes (letter case,
digits, punctuation, repetition). Each indicator is scaled by the log-ratio of its frequency in
the two classes, and a linear hinge-loss model is fitted on them by dual coordinate descent.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labspark.llm.common import texts
from labspark.llm.learning import fit_in_one_task, labelled_sample, logistic, logistic_fit

MAX_TRAINING_ROWS = 4000
SLOTS = 1 << 20
SIGNS = "\"'()[]{}<>.,;:!?*#%$&|-_=+~/"
CACHED_WORDS = 400_000


def shape(word: str) -> str:
    """Letter case and final punctuation: 'Hello,' -> 'Aa,', 'R2!!' -> 'A!!', '|' -> '|'."""
    core = word.strip(SIGNS)
    kind = "a" if core.islower() else "A" if core.isupper() else "0" if core.isdigit() else "Aa" if core else ""
    return kind + word[len(word.rstrip(SIGNS)) :][:6]


class WordCodes(dict):
    """A word's hash in the high and its shape's in the low 32 bits, computed when first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = crc32(word.lower().encode()) << 32 | crc32(shape(word).encode())
        return code


class Model:
    """Hashed n-gram weights, and the calibration of their sum to a probability."""

    def __init__(self) -> None:
        self.ratio, self.weights, self.bias = np.zeros(SLOTS), np.zeros(SLOTS), 0.0
        self.scale = np.zeros(2)
        self.words = WordCodes()

    def features(self, text: str) -> np.ndarray:
        """The distinct slots of a text's n-grams."""
        words = text.split()
        if not words:
            return np.zeros(0, np.int64)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        codes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        names, shapes = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
        shapes[1:][names[1:] == names[:-1]] = 7  # the same word again
        mix = np.uint64(0x9E3779B97F4A7C15)
        two = shapes[:-1] * mix + shapes[1:]
        three = two[:-1] * mix + shapes[2:]
        grams = np.concatenate([names, shapes + np.uint64(1 << 33), two, three]) * mix >> np.uint64(44)
        return np.unique(grams).astype(np.int64)

    def values(self, found: np.ndarray) -> np.ndarray:
        """The log-ratios of the slots found, scaled to length 1."""
        own = self.ratio[found]
        return own / (np.sqrt(own @ own) or 1.0)

    def margin(self, found: np.ndarray) -> float:
        return self.bias + float(self.weights[found] @ self.values(found))


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float = 1.0, rounds: int = 20) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent; the last weight is a constant's."""
    w = np.zeros(SLOTS + 1)
    dual = np.zeros(len(rows))
    rows = [np.append(r, SLOTS) for r in rows]
    values = [np.append(v, 1.0) for v in values]
    squares = np.array([v @ v for v in values])
    order = np.random.default_rng(11)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (w[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), cost)
            if new != dual[i]:
                w[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return w


def fit_quality(docs: list[str], good: np.ndarray) -> Model:
    """Train on documents labelled 1 (good) or 0; every fifth one only calibrates the result."""
    model = Model()
    rows = [model.features(d) for d in docs]
    if 0 < good.sum() < len(good):
        fifth = np.arange(len(docs)) % 5 == 4
        used = np.flatnonzero(~fifth)
        counts = [np.bincount(np.concatenate([rows[i] for i in used if good[i] == c] or [[]]).astype(int), minlength=SLOTS) + 1.0 for c in (0, 1)]
        model.ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        model.ratio[counts[0] + counts[1] == 2] = 0  # never seen
        w = descend([rows[i] for i in used], [model.values(rows[i]) for i in used], 2 * good[used] - 1)
        model.weights, model.bias = w[:-1], float(w[-1])
        margins = np.array([model.margin(r) for r in rows])
        if 0 < good[fifth].sum() < fifth.sum():
            margins, good = margins[fifth], good[fifth]
        model.scale = logistic_fit(margins[:, None], good)
    else:
        model.scale = logistic_fit(np.zeros((len(good), 1)), good)
    model.words.clear()
    return model


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> bytes:
    """A model from at most ``max_rows`` documents that ``labels`` (``doc_id, quality``) marks and
    that are not held out. Without labels of both kinds, every document gets the same score."""
    return fit_in_one_task(labelled_sample(docs, labels, "quality", max_rows), fit_quality)


def score_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, score`` for every row: the probability that the whole text is good.

    Null texts count as empty; ids may be null or repeated; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            margins = np.array([model.margin(model.features(t.as_py())) for t in batch["text"]], float)
            yield pa.record_batch([batch["doc_id"], pa.array(logistic(margins[:, None], model.scale))], ["doc_id", "score"])

    docs = texts(docs)
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
