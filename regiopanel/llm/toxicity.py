"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Unlabelled text is mostly clean but holds toxic texts at the rate of the class
prior. The non-negative positive-unlabelled risk takes the toxic share out of
the unlabelled loss, and keeps what remains from falling below zero, which is
where a plain correction starts to overfit. The classifier is linear in the
words and word beginnings that tell the two samples apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
PREFIXES = (4, 5)


def word_features(text: Column) -> Column:
    """Hashed ids of the distinct words of a text and of the first letters of longer words; null as empty."""
    words = F.filter(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")), lambda w: w != "")

    def hashed(items: Column, kind: int) -> Column:
        return F.transform(items, lambda w: F.pmod(F.xxhash64(w, F.lit(kind)), F.lit(BUCKETS)).cast("int"))

    starts = [hashed(F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.substring(w, 1, n)), n)
              for n in PREFIXES]
    return F.array_distinct(F.concat(hashed(words, 0), *starts))


@dataclass
class ToxicityModel:
    """Weights by feature id, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, features: Column) -> Column:
        """Probability of being toxic, 0 to 1."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            margins = np.fromiter((weights[r].sum() for r in rows), np.float64, len(rows)) + bias
            return pd.Series(1 / (1 + np.exp(-np.clip(margins, -40, 40))))

        return scored(features)


def _sample(docs: DataFrame, ids: DataFrame, rows: int) -> list[np.ndarray]:
    """Features of a repeatable random sample of at most ``rows`` of the documents in ``ids``.

    Only ids are shuffled to choose the sample; it is then broadcast to where the texts are. Of rows with
    one id, the one whose features come first in order counts.
    """
    order = F.xxhash64("id")
    picked = ids.select("id", order.alias("order")).distinct().orderBy("order").limit(rows)
    texts = docs.join(F.broadcast(picked.select("id")), "id", "left_semi").select("id", word_features(F.col("text")).alias("features"))
    found = texts.groupBy("id").agg(F.min("features").alias("features")).select(order.alias("order"), "features").toArrow()
    return [row.values.to_numpy() for row in found.sort_by("order")["features"]]


def _telling(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int, least_z: float) -> np.ndarray:
    """Ids of the features whose share of documents differs clearly between the samples."""
    def share(rows):
        return np.bincount(np.concatenate(rows), minlength=BUCKETS) / len(rows)

    p, u = share(positive), share(unlabelled)
    pooled = (p * len(positive) + u * len(unlabelled)) / (len(positive) + len(unlabelled))
    spread = np.sqrt(pooled * (1 - pooled) * (1 / len(positive) + 1 / len(unlabelled)))
    z = np.divide(p - u, spread, out=np.zeros(BUCKETS), where=spread > 0)
    best = np.argsort(-np.abs(z), kind="stable")[:most]
    return best[np.abs(z[best]) >= least_z]


def _matrix(rows: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    column = np.full(BUCKETS, -1)
    column[features] = np.arange(len(features))
    out = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        at = column[row]
        out[i, at[at >= 0]] = 1
    return out


def fit_weights(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled logistic risk by Adam on the whole sample."""
    def with_bias(x):
        return np.hstack([x, np.ones((len(x), 1), np.float32)])

    p, u = with_bias(positive), with_bias(unlabelled)
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        gp, gu = np.clip(p @ w, -40, 40), np.clip(u @ w, -40, 40)
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        clean_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        clean = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        if clean_risk >= 0:
            gradient = prior * (p.T @ (sp - 1)) / len(p) + clean
        else:  # step back from where the estimate of the clean loss is negative
            gradient = -clean
        gradient[:-1] += decay * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(
    docs: DataFrame,
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 3000,
    max_unlabelled: int = 9000,
    max_features: int = 2000,
    least_z: float = 4.0,
) -> ToxicityModel:
    """Fit a model on bounded samples: at most ``max_toxic`` and ``max_unlabelled`` documents.

    ``docs`` has ``id`` and ``text``; ``toxic`` and ``unlabelled`` have the ``id`` of the documents to learn from.
    ``prior`` is the share of toxic texts among the unlabelled ones. The samples go to the driver as
    feature ids. With no toxic or no unlabelled text every score is the prior.
    """
    prior = min(max(prior, 1e-6), 0.5)
    weights = np.zeros(BUCKETS, np.float32)
    positive = _sample(docs, toxic, max_toxic)
    background = _sample(docs, unlabelled, max_unlabelled)
    if not positive or not background:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    features = _telling(positive, background, max_features, least_z)
    fitted, bias = fit_weights(_matrix(positive, features), _matrix(background, features), prior)
    weights[features] = fitted
    return ToxicityModel(weights, bias)


def train_from_labels(docs: DataFrame, labels: DataFrame, learn_from: Column, **options) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``), using only the rows in ``learn_from``.

    The prior is the share of toxic rows among the labelled ones. Other columns are not used.
    """
    known = labels.filter(learn_from & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0]
    learnt = docs.filter(learn_from).select(F.col("doc_id").alias("id"))
    toxic = learnt.join(known.filter("toxic = 1").select(F.col("doc_id").alias("id")), "id", "left_semi")
    return train(docs.select(F.col("doc_id").alias("id"), "text"), toxic, learnt, prior or 0.0, **options)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by checksum, whose labels are never learnt from; null ids are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))
