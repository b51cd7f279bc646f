"""Text quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. A line is described by its own features and
those of the lines around it, and neighbouring labels are tied by transition
weights. Forward-backward gives each line's chance to be good; the mean of these,
weighted by line length, is the document's quality, which a last logistic fit
turns into the chance of label 1.

The model learns from documents with one label each, which all their lines take.

Rows: a null or empty text is one empty line and is scored as such. Without
labelled text of both kinds, every score is the share of label 1 (0.5 without
any). All columns are kept; ``score`` replaces one of that name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.rows import put_back, schema_with, set_aside, text_slices, texts
from aisle.llm.words import run_hashes, split_words

#: Labelled documents to learn from. They are read whole; longer ones than this many
#: characters are taken only where there are too few others.
TRAIN_DOCS = 1_500
USUAL_CHARS = 20_000
TRAIN_SLICE = 100

#: Steps and strength of the penalty on weights of the training.
STEPS = 300
PENALTY = 1e-3

#: Score from which a document passes.
THRESHOLD = 0.3

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~=_@+/"))
_STOPS = np.isin(np.arange(256), list(b".!?"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LOWER = np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_CLASSES = np.stack([_SYMBOLS, _STOPS, _UPPER, _DIGIT, _LOWER], axis=1).astype(np.float32)


def line_features(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features [line, feature] of all lines, their byte lengths, and where each text's lines begin."""
    words = split_words(batch)
    data = np.frombuffer(words.data, np.uint8)
    breaks = np.append(np.flatnonzero(data == 10), len(data))  # texts are joined by a newline too
    begins = np.concatenate([[0], breaks[:-1] + 1])
    size = (breaks - begins).astype(np.float64)
    first = np.searchsorted(begins, np.cumsum([0] + [len(t) + 1 for t in batch]))

    word_line = np.searchsorted(breaks, words.starts)
    hashes = words.hashes()
    n_words = np.bincount(word_line, minlength=len(breaks)).astype(np.float64)
    again = np.zeros(len(hashes), dtype=bool)
    for back in (1, 2):
        again[back:] |= (hashes[back:] == hashes[:-back]) & (word_line[back:] == word_line[:-back])
    repeated = np.bincount(word_line[again], minlength=len(breaks))
    marked = _SYMBOLS[data[words.ends - 1]] if len(hashes) else np.zeros(0, dtype=bool)
    marked_words = np.bincount(word_line[marked], minlength=len(breaks))

    chars = []
    for kind in _CLASSES.T:
        total = np.concatenate([[0], np.cumsum(kind[data])]) if len(data) < 1 << 23 else \
            np.concatenate([[0], np.cumsum(kind[data], dtype=np.float64)])
        chars.append((total[breaks] - total[begins]) / np.maximum(size, 1))
    symbols, stops, upper, digits, lower = chars

    text = np.repeat(np.arange(len(batch)), np.diff(first))
    keys = run_hashes(data.astype(np.uint64) + np.uint64(1), begins, breaks) ^ text.astype(np.uint64)
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    own = np.stack([np.log1p(n_words), np.log1p(size / np.maximum(n_words, 1)), symbols, marked_words / np.maximum(n_words, 1),
                    stops * 5, upper / np.maximum(upper + lower, 1e-3), digits, 1 - symbols - stops - upper - digits - lower,
                    repeated / np.maximum(n_words, 1), (counts[where] > 1) * (size > 0), size == 0], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.concatenate([own, own ** 2, before, after], axis=1), size, first


@dataclass
class LineModel:
    """Weights of the field and of the last fit from mean line quality to document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # one per feature, then the bias: evidence for a good line
    ties: np.ndarray  # [label, next label]
    slope: float
    offset: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]

    def score(self, batch: list[bytes]) -> np.ndarray:
        features, size, first = line_features(batch)
        good, _, _ = marginals(self.evidence(features), first, self.ties)
        return self.calibrated(document_quality(good, size, first))

    def calibrated(self, quality: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _logit(quality) + self.offset, -30, 30)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def document_quality(good: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of the lines' chances, weighted by their lengths."""
    weight = size + 1
    return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def marginals(evidence: np.ndarray, first: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Each line's chance to be good, the expected label pairs, and the log of the normaliser.

    Lines ``first[i]`` to ``first[i + 1]`` are one chain. Chains advance
    together, longest first, so the work is in proportion to the lines.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    live = np.searchsorted(-counts, -np.arange(counts[0]), side="left") if len(counts) else []
    node = np.stack([np.zeros_like(evidence), evidence], axis=1)
    forward, backward = np.zeros_like(node), np.zeros_like(node)
    forward[begin] = node[begin]
    for k, n in enumerate(live):
        if k:
            at = begin[:n] + k
            forward[at] = node[at] + np.logaddexp(forward[at - 1, :1] + ties[0], forward[at - 1, 1:] + ties[1])
    for k in range(len(live) - 2, -1, -1):
        at = begin[:live[k + 1]] + k
        ahead = node[at + 1] + backward[at + 1]
        backward[at] = np.logaddexp(ties[:, 0] + ahead[:, :1], ties[:, 1] + ahead[:, 1:])
    total = np.logaddexp(*(forward[begin + counts - 1].T))
    norm = np.zeros(len(evidence))
    norm[begin] = total
    norm = np.repeat(norm[first[:-1]], np.diff(first))
    good = np.exp(np.minimum(forward[:, 1] + backward[:, 1] - norm, 0))
    inner = np.ones(len(evidence), dtype=bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = (forward[at - 1][:, :, None] + ties + (node[at] + backward[at])[:, None, :] - norm[at, None, None])
    return good, np.exp(np.minimum(pairs, 0)).sum(axis=0), float(total.sum())


def fit_model(batch: list[bytes], labels: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> LineModel:
    """Fit the field by gradient steps on its likelihood, then the map from quality to label."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    if not len(batch) or labels.min() == labels.max():
        width = line_features([b""])[0].shape[1]
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)), 0.0, float(_logit(share)))
    parts = [line_features(batch[k:k + TRAIN_SLICE])
             for k in range(0, len(batch), TRAIN_SLICE)]  # in slices, to keep the driver's memory small
    features, size = (np.concatenate([part[k] for part in parts]) for k in range(2))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[2]) for part in parts]))])
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    inputs = np.concatenate([(features - mean) / scale, np.ones((len(features), 1))], axis=1)
    counts = np.diff(first)
    line_label = np.repeat(labels, counts).astype(np.float64)
    weights, ties = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels, labels), counts - 1)
    moments = [np.zeros(inputs.shape[1] + 4) for _ in range(2)]
    for step in range(1, steps + 1):
        good, pairs, _ = marginals(inputs @ weights, first, ties)
        slope = np.concatenate([inputs.T @ (line_label - good), (seen - pairs).ravel()]) / len(inputs)
        slope -= penalty * np.concatenate([weights, ties.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        move = 0.05 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-6)
        weights, ties = weights + move[:-4], ties + move[-4:].reshape(2, 2)
    model = LineModel(mean, scale, weights, ties, 1.0, 0.0)
    good, _, _ = marginals(inputs @ weights, first, ties)
    x = _logit(document_quality(good, size, first))
    for _ in range(50):  # Newton steps of a logistic fit with a light penalty
        p = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
        spread = p * (1 - p)
        gradient = np.array([((labels - p) * x).sum() - (model.slope - 1), (labels - p).sum() - model.offset])
        curve = np.array([[(spread * x * x).sum() + 1, (spread * x).sum()], [(spread * x).sum(), spread.sum() + 1]])
        change = np.linalg.solve(curve, gradient)
        model.slope, model.offset = float(model.slope + change[0]), float(model.offset + change[1])
        if np.abs(change).max() < 1e-6:
            break
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> LineModel:
    """Learn from a hashed choice of ``train_docs`` documents that ``labels`` (doc_id, quality) covers."""
    usable = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    long = F.coalesce(F.length("text"), F.lit(0)) > USUAL_CHARS
    covered = docs.select("doc_id", long.alias("long")).join(usable, "doc_id").distinct()
    chosen = covered.orderBy("long", F.xxhash64("doc_id"), "doc_id", "quality").limit(train_docs)
    rows = docs.select("doc_id", "text", long.alias("long")).join(F.broadcast(chosen), ["doc_id", "long"]).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["text"] or ""))
    return fit_model([(r["text"] or "").encode() for r in rows], np.array([r["quality"] for r in rows], dtype=np.int64))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with ``score``, the chance (0 to 1) that a text's quality label is 1."""
    docs = set_aside(docs, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(texts(part)))],
                                             [*part.schema.names, "score"])

    return put_back(docs.mapInArrow(run, schema_with(docs, score="double")))
