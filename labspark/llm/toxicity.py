"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so training tokens get their labels first: beginnings and
ends of words that occur in many different contexts of toxic documents, and far more often than in
others, mark a token of a toxic document. The field learns from these tokens with word
forms as features, and its forward-backward marginals give each token's probability. Their
sum and the text's length give the document's score; likely tokens give the offending offsets.
"""

from __future__ import annotations

import math
import pickle
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labspark.llm.common import texts
from labspark.llm.learning import fit_in_one_task, labelled_sample, logistic, logistic_fit

MAX_TRAINING_ROWS = 4000
STEPS = 512
SLOTS = 1 << 22
CACHED_WORDS = 400_000


EDGES = "\"'()[]{}<>.,;:!?*#%$&|-_=+~/"


def forms(word: str) -> list[str]:
    """The features of a lower-cased word without punctuation: itself, its beginnings, its ends.

    A beginning equals the word it would be on its own, as stems do."""
    sizes = range(3, min(len(word), 9))
    return [word, *[word[:i] for i in sizes], *["~" + word[-i:] for i in sizes]] if word else []


def filtered(odds: np.ndarray, first: np.ndarray, change: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Forward odds of state 1 against 0 after each token of one long chain.

    ``odds`` are the tokens' own, ``first`` marks tokens that begin a sequence. The chain is
    cut into stretches of STEPS tokens that advance side by side: once for both possible states before
    a stretch, and again when the actual ones are known, so the result is exact."""
    n = len(odds)
    rows = -(-n // STEPS)
    fill = rows * STEPS - n
    e = np.ascontiguousarray(np.append(odds, np.ones(fill)).reshape(rows, STEPS).T)
    s = np.ascontiguousarray(np.append(first, np.zeros(fill, bool)).reshape(rows, STEPS).T)

    def advance(zero: np.ndarray, one: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
        both = zero + one
        new_zero = np.where(s[i], both * start[0], zero * change[0, 0] + one * change[1, 0])
        new_one = e[i] * np.where(s[i], both * start[1], zero * change[0, 1] + one * change[1, 1])
        return new_zero, new_one

    zero, one = np.array([[1.0], [0.0]]).repeat(rows, 1), np.array([[0.0], [1.0]]).repeat(rows, 1)
    for i in range(STEPS):
        zero, one = advance(zero, one, i)
        scale = zero.sum(0) + one.sum(0)
        zero, one = zero / scale, one / scale
    before = np.empty((2, rows))
    state = np.array([0.5, 0.5])
    for k in range(rows):
        before[:, k] = state
        state = np.array([state @ zero[:, k], state @ one[:, k]])
        state /= state.sum()
    out = np.empty((STEPS, rows))
    zero, one = before
    for i in range(STEPS):
        zero, one = advance(zero, one, i)
        scale = zero + one
        zero, one = zero / scale, one / scale
        out[i] = one / np.maximum(zero, 1e-300)
    return out.T.reshape(-1)[:n]


def marginals(score: np.ndarray, first: np.ndarray, change: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's probability of state 1, and the forward and backward odds behind it."""
    odds = np.exp(np.clip(score, -25, 25))
    last = np.append(first[1:], True) if len(first) else first
    ahead = filtered(odds, first, change, start)
    back = filtered(odds[::-1], last[::-1], change.T, np.ones(2))[::-1]
    joint = ahead * back / odds
    return joint / (1 + joint), ahead, back


class WordScores(dict):
    """Log-odds of words under the features' weights, computed when first asked for."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        get, plain = self.weights.get, word.strip(EDGES)
        self[word] = score = self.bias + sum([get(f, 0.0) for f in forms(plain)])
        return score


class Field:
    """A two-state conditional random field over words, and the document score on top."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.bias, self.change, self.start = -5.0, np.ones((2, 2)), np.ones(2)
        self.document = np.array([0.0, 0.0, 0.0, -5.0])
        self.words: WordScores | None = None

    def tag(self, docs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of all tokens of ``docs`` in a row, and the number of tokens of each."""
        words = [d.lower().split() for d in docs]
        counts = np.array([len(w) for w in words], int)
        if self.words is None or len(self.words) > CACHED_WORDS:
            self.words = WordScores(self.weights, self.bias)
        score = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), float, counts.sum())
        first = np.zeros(len(score), bool)
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        return (marginals(score, first, self.change, self.start)[0] if len(score) else score), counts

    @staticmethod
    def summary(probability: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A document's features: expected toxic tokens, length, and their ratio."""
        total = np.concatenate([[0], np.cumsum(probability)])
        ends = np.cumsum(counts)
        expected = np.maximum(total[ends] - total[ends - counts], 0)
        return np.column_stack([np.log1p(expected), np.log1p(counts), np.sqrt(expected / np.maximum(counts, 1))])


def fit_field(docs: list[str], toxic: np.ndarray, rounds: int = 40) -> Field:
    """Train a field on documents labelled 1 (toxic) or 0."""
    field = Field()
    names: dict[str, int] = {}
    ids, counts = [], np.zeros(len(docs), int)
    for i, d in enumerate(docs):
        ids.append(np.array([names.setdefault(w, len(names)) for w in d.lower().split()], np.int64))
        counts[i] = len(ids[-1])
    if not counts.sum() or not 0 < toxic.sum() < len(toxic):
        field.document[-1] = math.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
        return field
    word = np.concatenate(ids)
    del ids
    in_toxic = np.repeat(toxic > 0, counts)
    first = np.zeros(len(word), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True

    # copies of a document repeat its contexts, so distinct (word before, word) pairs are counted
    context = np.where(first, -1, np.roll(word, 1)) * len(names) + word
    seen = [np.bincount(np.unique(context[in_toxic == t]) % len(names), minlength=len(names)) for t in (False, True)]
    del context
    feature, sizes = array("q"), array("q")
    for name in names:
        found = [crc32(f.encode()) % SLOTS for f in forms(name.strip(EDGES))]
        feature.extend(found)
        sizes.append(len(found))
    feature = np.frombuffer(feature, np.int64)
    of_word = np.repeat(np.arange(len(names)), np.frombuffer(sizes, np.int64))
    clean, bad = (np.bincount(feature, s[of_word], SLOTS) for s in seen)
    ratio = np.log((bad + 0.5) / seen[1].sum()) - np.log((clean + 0.5) / seen[0].sum())
    marker = (bad >= max(3, 0.01 * toxic.sum())) & (ratio > math.log(10))
    target = np.zeros(len(names), bool)
    target[of_word[marker[feature]]] = True
    target = target[word] & in_toxic

    # what is as common in other documents says nothing; the rest are numbered anew
    telling = (bad >= 3) & (ratio > math.log(3))
    keep = telling[feature]
    of_word, slots = of_word[keep], np.flatnonzero(telling)
    feature = np.searchsorted(slots, feature[keep])
    weights, bias, log_change, log_start = np.zeros(len(slots)), -5.0, np.zeros((2, 2)), np.zeros(2)
    inner = ~first[1:]
    step, square = None, None
    for i in range(1, rounds + 1):
        own = bias + np.bincount(of_word, weights[feature], len(names))
        change, start = np.exp(log_change), np.exp(log_start)
        p, ahead, back = marginals(own[word], first, change, start)
        wrong = target - p
        by_word = np.bincount(word, wrong, len(names))
        a, b = ahead[:-1][inner], back[1:][inner]
        joint = np.stack([np.full(len(a), change[0, 0]), change[0, 1] * b, change[1, 0] * a, change[1, 1] * a * b])
        expected = (joint / joint.sum(0)).sum(1)
        was = np.bincount(2 * target[:-1][inner] + target[1:][inner], minlength=4)
        starts = np.array([(~target[first]).sum() - (1 - p[first]).sum(), target[first].sum() - p[first].sum()])
        slope = np.concatenate([np.bincount(feature, by_word[of_word], len(slots)) - weights, [by_word.sum()], was - expected, starts])
        # Adam: steps of a like size for rare and frequent features
        step = 0.1 * slope if step is None else 0.9 * step + 0.1 * slope
        square = 0.01 * slope**2 if square is None else 0.99 * square + 0.01 * slope**2
        move = 0.3 * (step / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        weights += move[: len(slots)]
        bias += move[len(slots)]
        log_change = np.clip(log_change + move[-6:-2].reshape(2, 2), -8, 8)
        log_start = np.clip(log_start + move[-2:], -8, 8)
    weight_of = dict(zip(slots.tolist(), weights.tolist()))
    for name, seen_in_toxic in zip(names, seen[1]):
        if seen_in_toxic:
            hashed = ((f, crc32(f.encode()) % SLOTS) for f in forms(name.strip(EDGES)))
            field.weights |= {f: weight_of[h] for f, h in hashed if h in weight_of}
    field.bias, field.change, field.start = float(bias), np.exp(log_change), np.exp(log_start)
    own = bias + np.bincount(of_word, weights[feature], len(names))
    field.document = logistic_fit(Field.summary(marginals(own[word], first, field.change, field.start)[0], counts), toxic)
    return field


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> bytes:
    """A model from at most ``max_rows`` documents that ``labels`` (``doc_id, toxic``) marks and
    that are not held out. Without labels of both kinds, every document gets the same score."""
    return fit_in_one_task(labelled_sample(docs, labels, "toxic", max_rows), fit_field)


def score_toxicity(docs: DataFrame, model: bytes, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, spans`` for every row: the probability that the whole text is toxic, and
    ``start, length, probability`` (in code points) of each word more likely toxic than not.

    Null texts count as empty and have no spans; ids may be null or repeated; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    local: dict[str, Field] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = local.setdefault("field", pickle.loads(shared.value))
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                docs = part["text"].to_pylist()
                p, counts = field.tag(docs)
                scores = logistic(field.summary(p, counts), field.document)
                spans: list[list[dict]] = [[] for _ in docs]
                ends = np.cumsum(counts)
                likely = np.flatnonzero(p >= threshold)
                for i in np.unique(np.searchsorted(ends, likely, "right")):
                    own = p[ends[i] - counts[i] : ends[i]]
                    for m, q in zip(re.finditer(r"\S+", docs[i]), own):
                        if q >= threshold:
                            spans[i].append({"start": m.start(), "length": m.end() - m.start(), "probability": float(q)})
                yield pa.record_batch([part["doc_id"], pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("probability", pa.float64())]))
    docs = texts(docs)
    found = T.StructType.fromDDL("score double, spans array<struct<start:bigint,length:bigint,probability:double>>")
    return docs.mapInArrow(run, T.StructType([docs.schema["doc_id"], *found.fields]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more.

    Each row goes along with its own score, so none is written or shuffled for the choice."""
    rows = docs.select(F.struct("*").alias("doc_id"), "text")
    scores = score_toxicity(rows, train_toxicity(docs, labels))
    return scores.where(F.col("score") < threshold).select("doc_id.*")
