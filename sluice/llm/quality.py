"""Document quality from a linear-chain conditional random field over lines.

The field labels each line of a document good or bad, from features of the line itself
and of its neighbours, and from which labels tend to follow each other.  A document's
quality is the mean probability of its lines being good, each weighted by its length and
found by the forward-backward algorithm; a logistic curve fitted on the same training
documents turns it into the probability of the label 1.

Training labels are known for documents only.  All lines of a good document count as
good.  In a bad one, which usually also holds good lines, training alternates: the field
names the lines that look bad, then is fitted to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.columns import sampled
from sluice.llm.words import chunks, text_bytes, word_hashes, word_spans

#: Classes of bytes whose shares describe a line.
LOWER, UPPER, DIGIT, SYMBOL, MARK, SPACE = range(6)
CLASSES = np.full(256, LOWER, dtype=np.uint8)  # bytes beyond ASCII are parts of letters
CLASSES[65:91] = UPPER
CLASSES[48:58] = DIGIT
CLASSES[[b for b in range(33, 127) if not chr(b).isalnum()]] = SYMBOL
CLASSES[[ord(c) for c in ".,;:'\"-()"]] = MARK
CLASSES[:33] = SPACE
OWN_FEATURES = 11
FEATURES = 3 * OWN_FEATURES + 3


def line_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length, n + 1 counts that part the texts) of the lines that hold more than white space."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([ends[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    stops = np.append(starts[1:], len(data))
    first, last, _ = word_spans(data, ends)
    words = np.searchsorted(first, np.append(starts, len(data)))
    full = np.diff(words) > 0
    starts, stops = starts[full], stops[full]
    if not len(starts):
        return np.zeros((0, FEATURES)), np.zeros(0), np.zeros(len(ends), np.int64)
    counts = np.append(words[:-1][full], len(first))
    n_words = np.diff(counts)
    line = np.repeat(np.arange(len(starts)), n_words)
    size = (stops - starts).astype(np.float64)
    kinds = CLASSES[data]
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in (UPPER, DIGIT, SYMBOL, MARK, SPACE)], axis=1) / size[:, None]
    hashes = word_hashes(data, first, last)
    order = np.lexsort((hashes, line))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (line[order][1:] != line[order][:-1])
    distinct = np.bincount(line, weights=new, minlength=len(starts))
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    symbol_end = kinds[last - 1] == SYMBOL
    own = np.column_stack([
        shares,
        distinct / n_words ** 0.9,
        np.bincount(line, weights=again, minlength=len(starts)) / n_words,
        np.bincount(line, weights=symbol_end, minlength=len(starts)) / n_words,
        np.log1p(n_words) / 5,
        np.minimum(np.bincount(line, weights=last - first, minlength=len(starts)) / n_words / 10, 3),
        n_words < 4,
    ])
    bounds = np.searchsorted(starts, ends)
    inner = np.ones(len(starts) + 1, dtype=bool)
    inner[bounds] = False  # no neighbours across documents
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * inner[1:-1, None]
    after[:-1] = own[1:] * inner[1:-1, None]
    edges = np.column_stack([np.ones(len(own)), ~inner[:-1], ~inner[1:]])
    return np.hstack([own, before, after, edges]), size, bounds


@dataclass
class Field:
    """Weights of the chain: a bad line's score by its features, and the score of each label pair."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is bad, and the expected label pairs of all chains.

        All chains advance together, longest first, one line a step.
        """
        scores = np.clip(features @ self.weights, -30, 30)
        emit = np.column_stack([np.ones(len(scores)), np.exp(scores)])
        emit /= emit.sum(axis=1, keepdims=True)
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        heads, sizes = bounds[:-1][order], sizes[order]
        steps = int(sizes[0]) if len(sizes) else 0
        alive = np.searchsorted(-sizes, -np.arange(steps), side="left")
        move = np.exp(self.pairs)
        forward, backward = emit.copy(), np.ones_like(emit)
        for t in range(1, steps):
            at = heads[:alive[t]] + t
            step = (forward[at - 1] @ move) * emit[at]
            forward[at] = step / step.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(steps - 1, 0, -1):
            at = heads[:alive[t]] + t
            ahead = emit[at] * backward[at]
            both = forward[at - 1][:, :, None] * move * ahead[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            step = ahead @ move.T
            backward[at - 1] = step / step.sum(axis=1, keepdims=True)
        joint = forward * backward
        return joint[:, 1] / joint.sum(axis=1), expected

    def goodness(self, features: np.ndarray, sizes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of good lines, for each document; 0 without lines."""
        bad, _ = self.marginals(features, bounds)
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        total = np.bincount(doc, weights=sizes, minlength=len(bounds) - 1)
        return np.bincount(doc, weights=sizes * (1 - bad), minlength=len(bounds) - 1) / np.maximum(total, 1)

    def score(self, goodness: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * goodness + self.offset, -30, 30)))


def _fit_lines(field: Field, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int) -> Field:
    """Raise the likelihood of the line labels by gradient steps with momentum (Adam)."""
    inside = np.ones(len(labels), dtype=bool)
    inside[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    theta = np.concatenate([field.weights, field.pairs.ravel()])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):
        now = Field(theta[:-4], theta[-4:].reshape(2, 2))
        bad, expected = now.marginals(features, bounds)
        slope = np.concatenate([features.T @ (labels - bad), (seen - expected).ravel()]) / len(labels) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta = theta + 0.15 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return Field(theta[:-4], theta[-4:].reshape(2, 2))


def fit_field(texts: pa.Array, good: np.ndarray, rounds: int = 3, steps: int = 80) -> Field:
    """Train on labelled documents; ``good`` is 1 or 0 for each text."""
    data, ends = text_bytes(texts)
    parts = [line_features(data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]) for lo, hi in chunks(ends)]
    features = np.concatenate([np.zeros((0, FEATURES)), *(p[0] for p in parts)])
    sizes = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(p[2]) for p in parts)]))])
    field = Field(np.zeros(FEATURES), np.zeros((2, 2)))
    if not len(features) or len(np.unique(good)) < 2:
        return Field(field.weights, field.pairs, 0.0, 3.0 if good.mean() > 0.5 else -3.0) if len(good) else field
    doc = np.repeat(np.arange(len(good)), np.diff(bounds))
    labels = (good[doc] == 0).astype(np.int64)
    for _ in range(rounds):
        field = _fit_lines(field, features, bounds, labels, steps)
        bad, _ = field.marginals(features, bounds)
        worst = np.zeros(len(good))
        np.maximum.at(worst, doc, bad)
        labels = ((good[doc] == 0) & ((bad > 0.5) | (bad == worst[doc]))).astype(np.int64)
    x = field.goodness(features, sizes, bounds)
    slope, offset = 0.0, 0.0
    target = np.where(good == 1, 1 - 1 / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    for _ in range(50):  # Newton steps of a logistic regression with one input
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = p * (1 - p) + 1e-6
        hessian = np.array([[np.sum(w * x * x) + 0.01, np.sum(w * x)], [np.sum(w * x), np.sum(w) + 0.001]])
        step = np.linalg.solve(hessian, [np.sum((target - p) * x) - 0.01 * slope, np.sum(target - p) - 0.001 * offset])
        slope, offset = slope + np.clip(step[0], -5, 5), offset + np.clip(step[1], -5, 5)
    return Field(field.weights, field.pairs, slope, offset)


def _scores(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            data, ends = text_bytes(texts)
            for lo, hi in chunks(ends):
                features = line_features(data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
                yield pa.RecordBatch.from_arrays([ids[lo:hi], pa.array(model.value.score(model.value.goodness(*features)))], ["id", "score"])
    return score


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 4_000) -> Field:
    """Fit the field on at most about ``sample_rows`` labelled documents, chosen by a hash of their ids.

    Rows with a null id, text or label are left out of training.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["id"])
    share = sample_rows / max(1, known.count())
    chosen = known.where(sampled(F.col("id"), "quality", share))
    rows = chosen.join(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), "id").where("text IS NOT NULL").orderBy("id").toArrow()
    return fit_field(rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string()), rows["label"].to_numpy())


def quality_scores(docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the probability (0 to 1) that a document is good, for every row.

    Null, empty and blank texts have no good lines and get the lowest score.  Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_scores(shared), schema).withColumnRenamed("id", id_col)


def drop_low_quality(docs: DataFrame, model: Field, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents whose score is below ``threshold``, all columns unchanged.

    Rows with a null id can't be told apart and stay.
    """
    rejected = quality_scores(docs, model, id_col, text_col).where(F.col("score") < threshold).select(F.col(id_col).alias("_rejected")).distinct()
    return docs.join(rejected, docs[id_col] == F.col("_rejected"), "left_anti")
