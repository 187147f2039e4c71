"""Toxicity: a linear classifier on character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.llm.labelled import labelled_sample, logistic
from arealkit.llm.text import limit_batches

BUCKETS = 1 << 20
_STEP = np.uint32(0x9E3779B1)
_last = np.empty(BUCKETS, np.int32)  # scratch space, see ngram_buckets


def ngram_buckets(text: str, sizes: Iterable[int]) -> np.ndarray:
    """The distinct hash buckets of all character n-grams of the text, without case."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    sizes, found, hashes = set(sizes), [], np.zeros(len(chars), np.uint32)
    for n in range(1, max(sizes) + 1):
        if len(chars) < n:
            break
        hashes = (hashes[: len(chars) - n + 1] * _STEP) ^ (chars[n - 1 :] + np.uint32(n))
        if n in sizes:
            spread = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append(spread >> np.uint32(12))
    buckets = np.concatenate(found) if found else np.empty(0, np.uint32)
    order = np.arange(len(buckets), dtype=np.int32)
    _last[buckets] = order  # of equal buckets the last one stays
    return buckets[_last[buckets] == order]


@dataclass
class ToxicityModel:
    """``weights`` holds, for each bucket, its learned weight times its log-count ratio."""

    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...]

    def score(self, text: str) -> float:
        raw = self.intercept + float(self.weights[ngram_buckets(text, self.sizes)].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(raw, -500, 500))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, sizes: tuple[int, ...] = (3, 4, 5),
                 min_texts: int = 5, smoothing: float = 1.0, penalty: float = 1.0) -> ToxicityModel:
    """Learn from texts labelled 0 or 1.

    ``docs`` has doc_id and text, ``labels`` doc_id and label.  At most ``max_rows`` labelled
    texts are used, chosen by a hash of their id; they are read whole.  A bucket's ratio
    compares how many toxic and other texts have it; buckets in fewer than ``min_texts``
    of the sample are left out, and so are those that tell nothing (a ratio under 3 either way).
    Other columns, null texts, null ids and other labels are ignored.  With labels of
    one kind only, or none, every score is the share of label 1 (0.5 without any).
    """
    texts, label = labelled_sample(docs, labels, max_rows)
    toxic = label == 1
    counts = np.zeros((2, BUCKETS))
    for text, is_toxic in zip(texts, toxic):
        counts[int(is_toxic), ngram_buckets(text, sizes)] += 1
    weights = np.zeros(BUCKETS, np.float32)
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(weights, float(np.log(share / (1 - share))), sizes)
    share = (counts + smoothing) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 2 * smoothing)
    ratio = np.log(share[1] / share[0])
    ratio[(counts.sum(0) < min_texts) | (np.abs(ratio) < np.log(3))] = 0
    used = np.flatnonzero(ratio)
    place = np.zeros(BUCKETS, np.int64)
    place[used] = np.arange(len(used))
    rows, columns = [], []
    for row, text in enumerate(texts):
        buckets = ngram_buckets(text, sizes)
        buckets = buckets[ratio[buckets] != 0]
        rows.append(np.full(len(buckets), row))
        columns.append(place[buckets])
    rows, columns = np.concatenate(rows), np.concatenate(columns)
    learned, intercept = logistic(rows, columns, ratio[used][columns], toxic, len(used), penalty)
    weights[used] = learned * ratio[used]
    return ToxicityModel(weights, intercept, sizes)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of each whole text, 0 to 1.

    Null and empty texts get the score of a text without any telling n-gram.
    """
    spark = SparkSession.active()
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py() or "") for t in texts], pa.float64())

    return scores(text)
