"""Quality: document scores learned from preferences between pairs of texts (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealkit.llm.text import map_texts
from arealkit.session import stage, temporary_tables

# Texts of the rarer kind that are compared with others in one group.
TEXTS_PER_GROUP = 64

# The threshold's rank is exact up to this many texts, and beyond to one part in as many.
RANK_ACCURACY = 100_000

# Classes of bytes whose shares describe a text; bytes of non-ASCII letters count as lower case.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\r", ".,;:'\"()-", "!?", "|/\\_=<>[]{}~^`", "#$%&*+@")
_CLASS_OF = np.zeros(256, np.uint8)
for _number, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars.encode())] = _number


def features(text: str) -> np.ndarray:
    """What a text looks like: kinds of characters, length and variety of words, repetition of words and lines."""
    body = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_CLASS_OF[body], minlength=len(_CLASSES)) / max(1, len(body))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    again = sum(map(eq, words, words[1:])) / n
    shares = np.append(kinds[1:], [again, 1 - len(set(lines)) / len(lines)])
    return np.concatenate([shares, np.log1p(200 * shares), [
        np.log1p(len(words)), np.log1p(len(body) / n), len(set(words)) / n, float(not words)]])


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float
    centre: np.ndarray
    spread: np.ndarray

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.spread, -10, 10)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def score(self, texts: list[str]) -> np.ndarray:
        rows = np.array([features(t) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.raw(rows) - self.threshold, -500, 500)))


def _labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``place, label, features`` of every labelled text; ``place`` is a hash of its id."""
    labels = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = map_texts(texts, "features array<double>", lambda: lambda texts: ((features(t).tolist(),) for t in texts))
    found = found.join(labels, "doc_id").groupBy("doc_id", "label").agg(F.max("features").alias("features"))
    return found.select(F.xxhash64("doc_id").alias("place"), "label", "features")


def _groups(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """``good, bad``: the features of some texts of each kind, in groups of about equal size that hold every text.

    Texts of the rarer kind are in as many groups as it takes to give all others a counterpart.
    """
    rarer, n_rarer, n_other = (1, n_good, n_bad) if n_good < n_bad else (0, n_bad, n_good)
    blocks, parts = max(1, n_rarer // TEXTS_PER_GROUP), max(1, n_other // max(n_rarer, TEXTS_PER_GROUP))
    part = F.when(F.col("label") == rarer, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("place"), F.lit(parts)).cast("int")))
    dealt = rows.select("*", F.pmod("place", F.lit(blocks)).alias("block"), F.explode(part).alias("part"))
    kinds = [F.array_sort(F.collect_list(F.when(F.col("label") == kind, F.struct("place", "features")))) for kind in (1, 0)]
    return dealt.groupBy("block", "part").agg(kinds[0].alias("good"), kinds[1].alias("bad")).select(
        F.col("good.features").alias("good"), F.col("bad.features").alias("bad"))


def _newton_sums(groups: DataFrame, model: QualityModel, pairs_per_text: int) -> np.ndarray:
    """Slope (first row) and curvature of the logistic loss, summed over the pairs of all groups."""
    width = len(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            for kinds in zip(batch.column("good"), batch.column("bad")):
                good, bad = (model.scaled(k.values.flatten().to_numpy().reshape(-1, width)) for k in kinds)
                if not len(good) or not len(bad):
                    continue
                at = np.arange(max(len(good), len(bad)))
                ahead = np.concatenate([good[at % len(good)] - bad[(at + k) % len(bad)] for k in range(pairs_per_text)])
                chance = 1 / (1 + np.exp(-np.clip(ahead @ model.weights, -500, 500)))
                total[0] += ahead.T @ (chance - 1)
                total[1:] += (ahead * (chance * (1 - chance))[:, None]).T @ ahead
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    sums = groups.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("cell").column("value").to_numpy().reshape(width + 1, width)


def _threshold(rows: DataFrame, model: QualityModel, n_bad: int, n: int) -> float:
    """The middle between the two scores that have ``n_bad`` of all ``n`` on one side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(model.weights))
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(values))], ["raw"])

    ranks = [(n_bad - 0.5) / n, (n_bad + 0.5) / n]
    scores = rows.select("features").mapInArrow(run, "raw double")
    return float(np.mean(scores.agg(F.percentile_approx("raw", ranks, RANK_ACCURACY)).first()[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, pairs_per_text: int = 8, penalty: float = 1.0) -> QualityModel:
    """Learn a ranking of texts from pairs of which one is labelled good (1) and the other bad (0).

    The chance that one text is preferred to another is the logistic function of the
    difference of their scores, and a score is linear in the text's features.  The
    threshold is the quantile of the scores below which the share of bad labels lies.

    ``docs`` has doc_id and text, ``labels`` doc_id and label.  Every labelled text counts,
    each in ``pairs_per_text`` pairs or more; only sums over all pairs reach the driver.
    A repeated id counts once.  Other columns, null texts,
    null ids and other labels are ignored.  With labels of one kind only, or none, every
    score is the share of label 1 (0.5 without any).
    """
    width = len(features(""))
    with temporary_tables():
        rows = stage(_labelled_features(docs, labels), "labelled-features")
        each = [F.col("features")[i] for i in range(width)]
        n, n_good, *moments = rows.agg(F.count("*"), F.count_if(F.col("label") == 1), *map(F.avg, each), *map(F.stddev_pop, each)).first()
        n_bad = n - n_good
        if not n_good or not n_bad:
            share = (n_good + 0.5) / (n + 1)
            return QualityModel(np.zeros(width), -float(np.log(share / (1 - share))), np.zeros(width), np.ones(width))
        model = QualityModel(np.zeros(width), 0.0, np.array(moments[:width]), np.array(moments[width:]) + 1e-6)
        groups = stage(_groups(rows, n_good, n_bad), "preference-groups")
        for _ in range(25):  # Newton steps on the logistic loss of the differences
            slope, *curve = _newton_sums(groups, model, pairs_per_text)
            step = np.linalg.solve(curve + penalty * np.eye(width), slope + penalty * model.weights)
            model.weights = model.weights - step
            if np.abs(step).max() < 1e-6:
                break
        model.threshold = _threshold(rows, model, n_bad, n)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) in place of ``text``; the other columns stay.

    The whole text counts.  Null texts score like empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "quality double", lambda: lambda texts: zip(shared.value.score(texts).tolist()))
