"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words are hashed to embeddings, the sum of one for the word and one for its
first letters, so that inflected and compound forms share what is learned. Filters one, two and three words wide slide over
the text, the strongest response of each filter counts (max pooling), and a
logistic layer turns them into a logit. As only the strongest places count, a
single toxic phrase shows in a text of any length. Logits are calibrated to
probabilities on texts kept out of training, and each language gets the
threshold that serves it best there.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZE = 12
STEM = 5
WIDTHS = (1, 2, 3)
FILTERS = 12
CHUNK_WORDS = 1 << 14
LEAST_STEPS = 4000
LEAST_TEXTS, LEAST_SHARE = 5, 0.01  # texts that a bucket needs for an embedding of its own; the others share one

_words = re.compile(r"\w+").findall


@lru_cache(maxsize=1 << 17)
def _buckets(word: str) -> tuple[int, int]:
    data = word.encode("utf-8", "replace")
    return zlib.crc32(data) % (BUCKETS - 1) + 1, zlib.crc32(word[:STEM].encode("utf-8", "replace"), 1) % (BUCKETS - 1) + 1


def word_ids(text: str) -> np.ndarray:
    """Hash buckets of each lower-cased word and of its beginning. Bucket 0 pads texts shorter than a filter."""
    words = _words(text.lower())
    ids = np.fromiter(chain.from_iterable(map(_buckets, words)), np.int64, 2 * len(words)).reshape(-1, 2)
    return np.pad(ids, ((0, max(0, max(WIDTHS) - len(ids))), (0, 0)))


@dataclass
class ToxicityModel:
    """Network weights (about 3 MB), calibration, and thresholds per language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # per width: (width * SIZE) x FILTERS
    output: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 0) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        shapes = [(BUCKETS, SIZE), *((w * SIZE, FILTERS) for w in WIDTHS), (len(WIDTHS) * FILTERS,)]
        embeddings, *filters, output = (rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
        embeddings *= 0.1
        return cls(embeddings, filters, output)

    def start_from_odds(self, other: np.ndarray, toxic: np.ndarray) -> None:
        """Let the first filter of each width begin with how much more often toxic texts hold a word than others do."""
        self.embeddings[:, 0] = np.log(toxic / other) / 4
        for i, weights in enumerate(self.filters):
            weights[::SIZE, 0] = 1
            self.output[i * FILTERS] = 1

    def pool(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter and the place it came from."""
        best, places = [], []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            top, at = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
            for start in range(0, len(ids) - width + 1, CHUNK_WORDS):
                part = self.embeddings[ids[start : start + CHUNK_WORDS + width - 1]].sum(axis=1)
                n = len(part) - width + 1
                response = sum(part[i : i + n] @ weights[i * SIZE : (i + 1) * SIZE] for i in range(width))
                where = response.argmax(axis=0)
                value = response[where, np.arange(FILTERS)]
                at, top = np.where(value > top, where + start, at), np.maximum(value, top)
            best.append(top)
            places.append(at)
        return np.concatenate(best), np.concatenate(places)

    def logit(self, ids: np.ndarray) -> float:
        return float(np.maximum(self.pool(ids)[0], 0) @ self.output + self.bias)

    def learn(self, ids: np.ndarray, toxic: int, rate: float, past: list[np.ndarray]) -> None:
        """One step down the gradient, which reaches only the places that won the pooling.

        ``past`` sums the squared gradients of every weight. Steps are divided by
        its root (AdaGrad), so none is longer than ``rate`` and rare words learn
        as much as frequent ones.
        """
        response, places = self.pool(ids)
        active = np.maximum(response, 0)
        error = 1 / (1 + np.exp(-np.clip(active @ self.output + self.bias, -30, 30))) - toxic
        back = np.where(response > 0, error * self.output, 0).astype(np.float32)

        def step(weights: np.ndarray, gradient: np.ndarray, squares: np.ndarray) -> None:
            squares += gradient**2
            weights -= rate * gradient / np.sqrt(squares + 1e-8)

        touched, change = [], []
        for i, (width, weights) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            own = back[i * FILTERS : (i + 1) * FILTERS, None]
            windows = ids[places[i * FILTERS : (i + 1) * FILTERS, None] + np.arange(width)]  # filters x width x 2
            seen = self.embeddings[windows].sum(axis=2).reshape(FILTERS, -1)
            touched.append(windows.ravel())
            change.append(np.repeat((own * weights.T).reshape(-1, SIZE), windows.shape[2], axis=0))
            step(weights, (own * seen).T, past[i + 2])
        step(self.output, error * active, past[1])
        self.bias -= rate * error * 0.1
        buckets, place = np.unique(np.concatenate(touched), return_inverse=True)
        gradient = np.zeros((len(buckets), SIZE), np.float32)
        np.add.at(gradient, place, np.concatenate(change))
        past[0][buckets] += gradient**2
        self.embeddings[buckets] -= rate * gradient / np.sqrt(past[0][buckets] + 1e-8)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.logit(word_ids(text or "")) + self.shift, -30, 30))))


def _calibrate(model: ToxicityModel, logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
    """Fit slope and shift so that scores are probabilities at the labels' true shares."""
    scale = max(float(logits.std()), 1e-6)
    x = np.stack([logits / scale, np.ones_like(logits)])
    target = np.where(toxic == 1, 1 - 1 / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(3000):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        line -= 0.5 * (x @ (weight * (p - target))) / weight.sum()
    model.slope, model.shift = max(float(line[0]) / scale, 1e-3), float(line[1])


def best_threshold(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The score from which calling a text toxic gives the best F1; midway to the next lower score."""
    order = np.argsort(-scores, kind="stable")
    s, hit = scores[order], np.cumsum((weight * toxic)[order])
    f1 = 2 * hit / (np.cumsum(weight[order]) + (weight * toxic).sum())
    f1[:-1][s[:-1] == s[1:]] = 0
    best = int(np.argmax(f1))
    return float((s[best] + s[best + 1]) / 2) if best + 1 < len(s) else float(s[best])


def fit(texts: list[str], toxic: list[int], langs: list[str | None], weights: list[float], epochs: int = 2,
        rate: float = 0.05, min_labels: int = 20) -> ToxicityModel:
    """Train on four fifths of the texts; calibrate scores and thresholds on the rest.

    ``weights`` say how many labelled texts each one stands for. A language
    needs ``min_labels`` toxic texts among those kept out for a threshold of
    its own. Without texts of both kinds every text scores the share of toxic
    ones.
    """
    model, y, w = ToxicityModel.new(), np.array(toxic, int), np.array(weights, float)
    if not len(y) or y.min() == y.max():
        model.output[:] = 0
        model.shift = 10.0 if len(y) and y[0] else -10.0
        return model
    ids = [word_ids(t) for t in texts]
    rng = np.random.default_rng(0)
    held = np.arange(len(y)) % 5 == 4
    if len(set(y[held])) < 2:
        held[:] = True
        learning = np.arange(len(y))
    else:
        learning = np.flatnonzero(~held)
    in_texts = [np.bincount(np.concatenate([np.unique(ids[i]) for i in learning[y[learning] == label]]), minlength=BUCKETS) for label in (0, 1)]
    common = np.where(sum(in_texts) >= max(LEAST_TEXTS, LEAST_SHARE * len(learning)), np.arange(BUCKETS), 0)
    model.start_from_odds(*((found + 1) / ((y[learning] == label).sum() + 2) for label, found in enumerate(in_texts)))
    kinds = [rng.permutation(learning[y[learning] == label]) for label in (0, 1)]
    most = max(map(len, kinds))
    steps = max(epochs * most, LEAST_STEPS)
    past = [np.zeros_like(weights) for weights in (model.embeddings, model.output, *model.filters)]
    for step in range(steps):
        for label, own in enumerate(kinds):
            model.learn(common[ids[own[step % len(own)]]], label, rate * (1 - step / steps), past)
    model.embeddings = model.embeddings[common]
    out = np.flatnonzero(held)
    _calibrate(model, np.array([model.logit(ids[i]) for i in out]), y[out], w[out] / w[out].mean())
    scores = np.array([model.score(texts[i]) for i in out])
    model.threshold = best_threshold(scores, y[out], w[out])
    for lang in {langs[i] for i in out} - {None}:
        own = np.array([langs[i] == lang for i in out])
        if y[out][own].sum() >= min_labels:
            model.thresholds[lang] = best_threshold(scores[own], y[out][own], w[out][own])
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic", lang_col: str = "lang",
          rows_per_label: int = 4000) -> ToxicityModel:
    """Train on at most ``rows_per_label`` toxic and as many other texts, picked by a hash of the id.

    Ids are picked from ``labels``, then only their texts are fetched, so no
    other text moves. That bound is what reaches Spark's driver. Copies of a
    text count as one that weighs more; so does a text that stands for several
    labelled ones. Rows without text or label are left out. Languages only set
    thresholds.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic")).where("toxic in (0, 1) and id is not null")
    totals = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    pick = F.xxhash64("id")
    toxic, other = (marked.where(F.col("toxic") == label).orderBy(pick, "id").limit(rows_per_label) for label in (1, 0))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text != ''")
    picked = own.join(F.broadcast(toxic.unionByName(other)), "id").limit(2 * rows_per_label).collect()
    found: dict[tuple[str, int], list] = {}
    for r in sorted(picked, key=lambda r: (r.id, r.text)):
        found.setdefault((r.text, r.toxic), [r.lang, 0.0])[1] += totals[r.toxic] / min(totals[r.toxic], rows_per_label)
    order = np.random.default_rng(0).permutation(len(found))
    texts = [(*key, *value) for key, value in found.items()]
    return fit(*([texts[i][column] for i in order] for column in range(4)))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang: Column | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, whole texts) and ``toxic_for_lang``, the verdict at the language's threshold.

    Null and empty texts score as texts without words. ``lang`` chooses only the
    threshold; null or unknown languages use the common one. Columns of these
    names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype(float)

    threshold = F.lit(model.threshold)
    if lang is not None and model.thresholds:
        known = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])
        threshold = F.coalesce(known[F.coalesce(lang, F.lit(""))], threshold)
    judged = docs.withColumn("__threshold", threshold).withColumn("score", judge(F.col(text_col)))
    return judged.withColumn("toxic_for_lang", F.col("score") >= F.col("__threshold")).drop("__threshold")
