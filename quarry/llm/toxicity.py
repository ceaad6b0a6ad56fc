"""Toxicity scores from a convolutional text classifier over hashed word embeddings.

A word's embedding is the mean of the embeddings of its hashed features: the word itself and its
beginnings, so inflected forms share their stem's weights. Filters one, two and three words wide run
over the whole text, each filter keeps its highest response, and a logistic output combines them. A
single offensive phrase therefore counts as much in a long document as in a short one.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small

from .sampling import first_of_each_class, known_labels, labelled_sample
from .worker_state import held

WIDTHS = (1, 2, 3)
PREFIXES = (3, 4, 5, 6)
EDGE_MARKS = b".,;:!?\"'()[]{}<>*#&%$|-"
#: Scores are shifted so that this is the best cut on validation texts.
DECISION = 0.3
#: Score histograms have this many bins per unit of the logit.
BINS = 100


def word_features(word: bytes, buckets: int) -> list[int]:
    """Hash buckets of a word and of its beginnings, in bytes, without marks around it."""
    text = word.lower().strip(EDGE_MARKS)
    return [zlib.crc32(text, 1) % buckets, *(zlib.crc32(text[:n]) % buckets for n in PREFIXES if len(text) >= n)]


@dataclass
class ToxicityModel:
    """Embeddings, filters (one array of width x dimension x filters per width), output weights and the
    decision thresholds by language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    intercept: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def word_vectors(self, words: list[bytes]) -> np.ndarray:
        features = [word_features(w, len(self.embeddings)) for w in words]
        counts = np.fromiter(map(len, features), np.int64, len(features))
        flat = np.fromiter((f for fs in features for f in fs), np.int64, int(counts.sum()))
        sums = np.add.reduceat(self.embeddings[flat], np.cumsum(counts) - counts)
        return sums / counts[:, None].astype(np.float32)

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        logit = np.maximum(pooled + self.bias, 0) @ self.output + self.intercept
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


class ToxicityScorer:
    """Applies a model to texts. The responses of each distinct word to every filter row are computed
    once and kept until ``max_words`` are held."""

    def __init__(self, model: ToxicityModel, max_words: int = 400_000, block: int = 50_000):
        self.model, self.max_words, self.block = model, max_words, block
        self.kernel = np.concatenate([row for f in model.filters for row in f], axis=1)
        self._reset()

    def _reset(self) -> None:
        self.index: dict[bytes, int] = {}
        self.responses = np.zeros((1024, self.kernel.shape[1]), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        n = len(self.index)
        while n + len(words) > len(self.responses):
            self.responses = np.concatenate([self.responses, np.zeros_like(self.responses)])
        self.responses[n:n + len(words)] = self.model.word_vectors(words) @ self.kernel
        self.index.update(zip(words, range(n, n + len(words))))

    def pooled(self, words: list[bytes]) -> np.ndarray:
        """Highest response of every filter; a text shorter than a filter gets that filter's zero."""
        count = self.model.filters[0].shape[2]
        best = np.full(count * len(WIDTHS), -np.inf, np.float32)
        overlap = max(WIDTHS) - 1
        for begin in range(0, max(len(words) - overlap, 1), self.block):
            part = words[begin:begin + self.block + overlap]
            if len(self.index) > self.max_words:
                self._reset()
            try:
                at = np.fromiter(map(self.index.__getitem__, part), np.int64, len(part))
            except KeyError:
                self._learn([w for w in dict.fromkeys(part) if w not in self.index])
                at = np.fromiter(map(self.index.__getitem__, part), np.int64, len(part))
            rows, column = self.responses[at], 0
            for i, width in enumerate(WIDTHS):
                if len(part) >= width:
                    n = len(part) - width + 1
                    total = rows[:n, column:column + count]
                    for j in range(1, width):
                        total = total + rows[j:j + n, column + j * count:column + (j + 1) * count]
                    np.maximum(best[i * count:(i + 1) * count], total.max(axis=0), out=best[i * count:(i + 1) * count])
                column += width * count
        return np.where(np.isfinite(best), best, 0)


def _numbered(texts: list[str | None]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct words of ``texts``, and each text as their numbers."""
    index: dict[bytes, int] = {}
    coded = [np.fromiter((index.setdefault(w, len(index)) for w in (t or "").encode("utf-8", "replace").split()), np.int32) for t in texts]
    return list(index), coded


def _feature_rows(words: list[bytes], buckets: int) -> np.ndarray:
    """``word_features`` of all words, filled up with -1."""
    rows = np.full((len(words), len(PREFIXES) + 1), -1, np.int64)
    for i, word in enumerate(words):
        features = word_features(word, buckets)
        rows[i, :len(features)] = features
    return rows


def _initial_embeddings(texts: list[np.ndarray], features: np.ndarray, labels: np.ndarray, buckets: int, dims: int,
                        rng: np.random.Generator) -> np.ndarray:
    """Small random values, and in the first dimension the shrunken log-odds of each feature in toxic texts."""
    counts = np.zeros((2, buckets))
    for words, label in zip(texts, labels):
        own = np.unique(features[words])
        counts[label, own[own >= 0]] += 1
    totals = np.bincount(labels, minlength=2)
    odds = np.log((counts[1] + 0.5) / (totals[1] + 1)) - np.log((counts[0] + 0.5) / (totals[0] + 1))
    n = counts.sum(axis=0)
    out = rng.normal(0, 0.05, (buckets, dims)).astype(np.float32)
    out[:, 0] = odds * n / (n + 4)
    return out


def _best_cut(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The logit in the middle between two scores that gives the highest F1, of cuts that flag more toxic texts than
    others; below the highest score if there is none. A score stands for as many texts as its weight."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum((labels * weights)[order])
    flagged = np.cumsum(weights[order])
    f1 = np.where(2 * hits > flagged, 2 * hits / (flagged + hits[-1]), 0)
    ranked = np.append(scores[order], scores[order][-1] - 1)
    f1[ranked[:-1] == ranked[1:]] = 0
    top = int(np.argmax(f1))
    return float(ranked[top] + ranked[top + 1]) / 2


def _set_cuts(model: ToxicityModel, logits: np.ndarray, labels: np.ndarray, langs: np.ndarray, counts: np.ndarray,
              weights: np.ndarray) -> None:
    """Shift the model so that the best overall cut is at ``DECISION``, and set the threshold of each language with at
    least ten toxic and ten other texts."""
    shift = _logit(DECISION) - _best_cut(logits, labels, weights)
    model.intercept += shift
    for lang in np.unique(langs):
        own = langs == lang
        if min((counts * labels)[own].sum(), (counts * (1 - labels))[own].sum()) >= 10:
            model.thresholds[str(lang)] = 1 / (1 + math.exp(-_best_cut(logits[own] + shift, labels[own], weights[own])))


def train_toxicity(rows: list[tuple], buckets: int = 1 << 16, dims: int = 8, filters: int = 8, epochs: int = 6,
                   rate: float = 0.02, seed: int = 7, validate: bool = True) -> ToxicityModel:
    """Fit the classifier on (text, label, lang) rows. Needs at least one row of each label; with fewer the
    model gives every text the observed share of toxic texts.

    A fifth of the rows is kept for validation and sets the cuts. Without ``validate`` all rows are learned from and
    the cuts are left to the caller.
    """
    rng = np.random.default_rng(seed)
    words, texts = _numbered([t for t, _, _ in rows])
    labels = np.array([y for _, y, _ in rows], np.int64)
    count = filters * len(WIDTHS)
    model = ToxicityModel(np.zeros((buckets, dims), np.float32), [np.zeros((w, dims, filters), np.float32) for w in WIDTHS],
                          np.zeros(count, np.float32), np.zeros(count, np.float32))
    positives = int(labels.sum()) if len(labels) else 0
    if positives in (0, len(labels)):
        model.intercept = math.log((positives + 0.5) / (len(labels) - positives + 0.5)) if len(labels) else -3.0
        return model
    validation = (np.arange(len(rows)) % 5 == 4) & validate
    if not labels[validation].any() or labels[validation].all() or labels[~validation].sum() in (0, (~validation).sum()):
        validation[:] = False
    train = np.flatnonzero(~validation)
    features = _feature_rows(words, buckets)
    model.embeddings = _initial_embeddings([texts[i] for i in train], features, labels[train], buckets, dims, rng)
    for f in model.filters:
        f += rng.normal(0, 0.2, f.shape).astype(np.float32)
        f[:, 0, 0] = 1.0
    model.output += rng.uniform(0.05, 0.3, count).astype(np.float32)
    model.intercept = -2.0
    _descend(model, [texts[i] for i in train], features, labels[train], epochs, rate, rng)

    if not validate:
        return model
    unseen = np.flatnonzero(validation) if validation.any() else train
    scorer = ToxicityScorer(model)
    logits = np.array([_logit(model.probability(scorer.pooled([words[n] for n in texts[i]]))) for i in unseen])
    ones = np.ones(len(unseen))
    _set_cuts(model, logits, labels[unseen], np.array([str(rows[i][2]) for i in unseen]), ones, ones)
    return model


def _logit(p: float) -> float:
    p = min(max(float(p), 1e-12), 1 - 1e-12)
    return math.log(p / (1 - p))


def _descend(model: ToxicityModel, coded: list[np.ndarray], padded: np.ndarray, labels: np.ndarray, epochs: int, rate: float,
             rng: np.random.Generator, batch: int = 64) -> None:
    """Adagrad steps. Max pooling passes each filter's gradient to the one place that gave the maximum, so a
    step touches few embeddings."""
    filters = model.filters[0].shape[2]
    sizes = (padded >= 0).sum(axis=1).astype(np.float32)
    weight = np.where(labels == 1, 0.5 * len(labels) / labels.sum(), 0.5 * len(labels) / (1 - labels).sum())
    seen_e = np.full(model.embeddings.shape, 1e-2, np.float32)
    seen_f = [np.full(f.shape, 1e-2, np.float32) for f in model.filters]
    seen_o, seen_b, seen_i = np.full(model.output.shape, 1e-2), np.full(model.bias.shape, 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(coded))
        for begin in range(0, len(order), batch):
            docs = [d for d in order[begin:begin + batch] if len(coded[d]) >= max(WIDTHS)]
            if not docs:
                continue
            words, where = np.unique(np.concatenate([coded[d] for d in docs]), return_inverse=True)
            rows = padded[words]
            vectors = (model.embeddings[np.maximum(rows, 0)] * (rows >= 0)[:, :, None]).sum(axis=1) / sizes[words][:, None]
            kernel = np.concatenate([row for f in model.filters for row in f], axis=1)
            responses = vectors @ kernel
            pooled = np.zeros((len(docs), filters * len(WIDTHS)), np.float32)
            places = np.zeros(pooled.shape, np.int64)
            start = 0
            for r, d in enumerate(docs):
                at, column = where[start:start + len(coded[d])], 0
                own = responses[at]
                for i, width in enumerate(WIDTHS):
                    n = len(at) - width + 1
                    total = sum(own[j:j + n, column + j * filters:column + (j + 1) * filters] for j in range(width))
                    best = total.argmax(axis=0)
                    pooled[r, i * filters:(i + 1) * filters] = total[best, np.arange(filters)]
                    places[r, i * filters:(i + 1) * filters] = best + start
                    column += width * filters
                start += len(at)
            active = pooled + model.bias
            error = (model.probability(pooled) - labels[docs]) * weight[docs] / len(docs)
            back = error[:, None] * model.output * (active > 0)
            gradient = error @ np.maximum(active, 0)
            seen_o += gradient ** 2
            model.output -= (rate * gradient / np.sqrt(seen_o)).astype(np.float32)
            seen_b += back.sum(axis=0) ** 2
            model.bias -= (rate * back.sum(axis=0) / np.sqrt(seen_b)).astype(np.float32)
            seen_i += error.sum() ** 2
            model.intercept -= float(rate * error.sum() / math.sqrt(seen_i))
            for i, width in enumerate(WIDTHS):
                own, place = back[:, i * filters:(i + 1) * filters], places[:, i * filters:(i + 1) * filters]
                for j in range(width):
                    used = where[place + j]
                    grad_f = np.einsum("df,dfe->ef", own, vectors[used])
                    grad_v = own[:, :, None] * model.filters[i][j].T[None]
                    seen_f[i][j] += grad_f ** 2
                    model.filters[i][j] -= rate * grad_f / np.sqrt(seen_f[i][j])
                    hit = rows[used]
                    spread = np.broadcast_to((grad_v / sizes[words][used][:, :, None])[:, :, None, :], (*hit.shape, vectors.shape[1]))
                    valid = hit >= 0
                    targets, inverse = np.unique(hit[valid], return_inverse=True)
                    total = np.zeros((len(targets), vectors.shape[1]), np.float32)
                    np.add.at(total, inverse, spread[valid])
                    seen_e[targets] += total ** 2
                    model.embeddings[targets] -= rate * total / np.sqrt(seen_e[targets])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_docs: int = 4000,
                 max_chars: int = 20_000) -> ToxicityModel:
    """Train on at most ``max_docs`` texts of each class, none longer than ``max_chars``, and set the cuts on all labelled
    texts.

    A fifth of the documents is never learned from, so there are unseen texts in small tables too.
    """
    known = known_labels(labels, label)
    unseen = F.pmod(F.xxhash64(F.lit("unseen"), "doc_id"), F.lit(5)) == 0
    for learnable in (known.where(~unseen), known):
        rows = labelled_sample(docs, learnable, "label", max_docs, max_chars)
        if len({y for _, y, _ in rows}) == 2:
            break
    else:
        return train_toxicity(rows)
    model = train_toxicity(rows, validate=False)

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    learned = first_of_each_class(learnable, max_docs).select("doc_id", F.lit(True).alias("chosen"))
    short = F.coalesce(F.length("text") <= max_chars, F.lit(False))
    texts = docs.select("doc_id", "text", lang.cast("string").alias("lang")).join(broadcast_if_small(known), "doc_id").join(
        F.broadcast(learned), "doc_id", "left").select(
        "text", "lang", "label", short.alias("short"), (short & F.col("chosen").isNotNull()).alias("learned"))
    _calibrate(model, texts)
    return model


def _calibrate(model: ToxicityModel, texts: DataFrame) -> None:
    """Set the cuts from histograms of the scores of ``texts`` (text, lang, label, short, learned).

    Texts that were learned from score too well. The unseen short texts of their class stand for them, so both
    classes keep their shares of the table.
    """
    shared, key = texts.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = held(key, lambda: ToxicityScorer(shared.value))
        for batch in batches:
            pooled = [scorer.pooled((t.as_py() or "").encode("utf-8", "replace").split()) for t in batch.column(0)]
            found = [round(_logit(p) * BINS) for p in scorer.model.probability(np.array(pooled))] if pooled else []
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.int32())], names=["lang", "label", "short", "learned", "bin"])

    rows = texts.mapInArrow(bins, "lang string, label int, short boolean, learned boolean, bin int").groupBy(
        "lang", "label", "short", "learned", "bin").count().orderBy("bin", "label", "lang", "short", "learned").collect()
    labels, short, learned, places, counts = (np.array([r[c] for r in rows]) for c in ("label", "short", "learned", "bin", "count"))
    weights = counts.astype(float)
    stand_ins = [short & ~learned & (labels == y) for y in (0, 1)]
    if all(s.any() for s in stand_ins):
        for y, s in enumerate(stand_ins):
            weights[s] *= 1 + counts[learned & (labels == y)].sum() / counts[s].sum()
        weights[learned] = 0
    used = weights > 0
    _set_cuts(model, places[used] / BINS, labels[used], np.array([str(r["lang"]) for r in rows])[used], counts[used], weights[used])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text, and lang if present).

    Returns doc_id, score (0 to 1) and flagged: whether the score reaches the threshold of the row's
    language. The language never enters the score. Null and empty texts are scored as texts without
    words; repeated rows get equal scores; other columns are ignored.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = held(key, lambda: ToxicityScorer(shared.value))
        for batch in batches:
            pooled = [scorer.pooled((t.as_py() or "").encode("utf-8", "replace").split()) for t in batch.column(1)]
            scores = scorer.model.probability(np.array(pooled)) if pooled else np.zeros(0)
            cuts = [scorer.model.thresholds.get(str(lang), DECISION) for lang in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(scores.astype(float)),
                                              pa.array(scores >= np.array(cuts, float))], names=["doc_id", "score", "flagged"])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", "text", lang.cast("string").alias("lang")).mapInArrow(
        score, "doc_id long, score double, flagged boolean")
