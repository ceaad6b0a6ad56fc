"""Quality scores from a byte-level convolutional network.

Filters eight bytes wide run over every position of the text, chunk by chunk, and each keeps its
highest response in a chunk. Neighbouring chunks overlap by a filter's width less one, so no pattern is
missed at a border. The document's features are the averages over its chunks, weighted by length, and
a logistic output turns them into one probability. Working on bytes, the network needs no words and
treats every language and every kind of debris alike.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .sampling import labelled_sample
from .worker_state import held

WIDTH = 8
CHUNK = 512
#: Scores are shifted so that this is the best cut on validation texts.
DECISION = 0.3


@dataclass
class QualityModel:
    """``filters`` has a weight for each place in the window, byte and filter."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    intercept: float = 0.0

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.output + self.intercept, -50, 50)))


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes, followed by spaces where the text is shorter than a filter."""
    raw = (text or "").encode("utf-8", "replace")
    return np.frombuffer(raw.ljust(WIDTH), np.uint8)


class QualityScorer:
    """Applies a model. The weights of two neighbouring bytes are added once, in a table over byte pairs, so a
    window costs four look-ups instead of eight."""

    def __init__(self, model: QualityModel, block: int = 128 * CHUNK):
        self.model, self.block = model, block
        f = model.filters
        self.pairs = [(f[j][:, None, :] + f[j + 1][None, :, :]).reshape(65536, -1) for j in range(0, WIDTH, 2)]

    def features(self, data: np.ndarray) -> np.ndarray:
        total, windows = np.zeros(len(self.model.bias), np.float64), len(data) - WIDTH + 1
        for begin in range(0, windows, self.block):
            part = data[begin:begin + self.block + WIDTH - 1]
            codes = part[:-1].astype(np.uint16) << 8 | part[1:]
            n = len(part) - WIDTH + 1
            response = self.pairs[0].take(codes[:n], axis=0)
            for i in range(1, len(self.pairs)):
                response += self.pairs[i].take(codes[2 * i:2 * i + n], axis=0)
            starts = np.arange(0, n, CHUNK)
            pooled = np.maximum(np.maximum.reduceat(response, starts, axis=0) + self.model.bias, 0)
            total += np.diff(np.append(starts, n)) @ pooled
        return (total / windows).astype(np.float32)


def train_quality(rows: list[tuple], filters: int = 16, epochs: int = 10, rate: float = 0.05,
                  seed: int = 7) -> QualityModel:
    """Fit the network on (text, label, lang) rows; the language is not used.

    With one label only, every text gets the observed share. A fifth of the rows is kept for validation,
    which sets the shift that puts the best cut at ``DECISION``.
    """
    rng = np.random.default_rng(seed)
    labels = np.array([y for _, y, _ in rows], np.int64)
    model = QualityModel(rng.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32), np.full(filters, 0.1, np.float32),
                         np.zeros(filters, np.float32))
    good = int(labels.sum()) if len(labels) else 0
    if good in (0, len(labels)):
        model.intercept = math.log((good + 0.5) / (len(labels) - good + 0.5)) if len(labels) else 0.0
        return model
    data = [text_bytes(t) for t, _, _ in rows]
    validation = np.arange(len(rows)) % 5 == 4
    if min(labels[validation].sum(), (1 - labels[validation]).sum(), labels[~validation].sum(), (1 - labels[~validation]).sum()) == 0:
        validation[:] = False
    train = np.flatnonzero(~validation)
    model.output += rng.normal(0, 0.3, filters).astype(np.float32)
    _descend(model, [data[i] for i in train], labels[train], epochs, rate, rng)
    unseen = np.flatnonzero(validation) if validation.any() else train
    scorer = QualityScorer(model)
    logits = np.array([scorer.features(data[i]) for i in unseen]) @ model.output + model.intercept
    model.intercept += math.log(DECISION / (1 - DECISION)) - _even_cut(logits, labels[unseen])
    return model


def _even_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the highest mean of the two labels' hit rates, in the middle between two scores."""
    order = np.argsort(-logits, kind="stable")
    hits, wrong = np.cumsum(labels[order]) / labels.sum(), np.cumsum(1 - labels[order]) / (1 - labels).sum()
    ranked = np.append(logits[order], logits[order][-1] - 1)
    gain = np.where(ranked[:-1] == ranked[1:], -1, hits - wrong)
    top = int(np.argmax(gain))
    return float(ranked[top] + ranked[top + 1]) / 2


def _descend(model: QualityModel, data: list[np.ndarray], labels: np.ndarray, epochs: int, rate: float,
             rng: np.random.Generator, batch: int = 32, chunks: int = 8) -> None:
    """Adagrad steps. Each visit of a text learns from at most ``chunks`` of its chunks, drawn anew; the gradient
    of a maximum goes to the eight bytes that gave it."""
    weight = np.where(labels == 1, 0.5 * len(labels) / labels.sum(), 0.5 * len(labels) / (1 - labels).sum())
    count = len(model.bias)
    seen = [np.full(x.shape, 1e-3, np.float32) for x in (model.filters, model.bias, model.output)]
    seen_i = 1e-3
    places = np.arange(WIDTH)[None, :, None]
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for begin in range(0, len(order), batch):
            docs = order[begin:begin + batch]
            windows, owner = [], []
            for r, d in enumerate(docs):
                starts = np.arange(0, len(data[d]) - WIDTH + 1, CHUNK)
                for s in rng.choice(starts, min(chunks, len(starts)), replace=False):
                    windows.append(data[d][s:s + CHUNK + WIDTH - 1])
                    owner.append(r)
            owner = np.array(owner)
            share = 1 / np.bincount(owner, minlength=len(docs))[owner]
            pooled, bytes_at = np.zeros((len(windows), count), np.float32), np.zeros((len(windows), WIDTH, count), np.int64)
            for c, part in enumerate(windows):
                n = len(part) - WIDTH + 1
                response = model.filters[0].take(part[:n], axis=0)
                for j in range(1, WIDTH):
                    response += model.filters[j].take(part[j:j + n], axis=0)
                best = response.argmax(axis=0)
                pooled[c] = response[best, np.arange(count)]
                bytes_at[c] = part[best[None, :] + np.arange(WIDTH)[:, None]]
            active = np.maximum(pooled + model.bias, 0)
            features = np.zeros((len(docs), count), np.float32)
            np.add.at(features, owner, active * share[:, None])
            error = (model.probability(features) - labels[docs]) * weight[docs] / len(docs)
            back = (error[owner] * share)[:, None] * model.output * (active > 0)
            grad = np.zeros_like(model.filters)
            np.add.at(grad, (places, bytes_at, np.arange(count)[None, None, :]), back[:, None, :])
            for value, total, step in zip((model.filters, model.bias, model.output), seen,
                                          (grad, back.sum(axis=0), error @ features)):
                total += step ** 2
                value -= (rate * step / np.sqrt(total)).astype(np.float32)
            seen_i += error.sum() ** 2
            model.intercept -= float(rate * error.sum() / math.sqrt(seen_i))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_docs: int = 3000,
                max_chars: int = 20_000) -> QualityModel:
    """Train on at most ``max_docs`` texts of each class, none longer than ``max_chars``."""
    return train_quality(labelled_sample(docs, labels, label, max_docs, max_chars))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): doc_id and score, from 0 to 1, higher for better texts.

    Null and empty texts are scored as a few spaces. Repeated rows get equal scores; other columns are
    ignored; an empty table gives no rows.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = held(key, lambda: QualityScorer(shared.value))
        for batch in batches:
            features = [scorer.features(text_bytes(t.as_py())) for t in batch.column(1)]
            scores = scorer.model.probability(np.array(features)) if features else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(scores.astype(float))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
