"""What the toxicity classifier learns with: a bounded sample of labelled texts and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[list[str], np.ndarray]:
    """At most ``max_rows`` whole texts with their labels (0 or 1), chosen by a hash of the id.

    Only labels of documents with a text take part in the choice, so labels of absent ones change nothing.
    A repeated id counts once, with its largest text, so that the bound holds however
    often an id comes back.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    docs = docs.select("doc_id", "text").where("text is not null")
    present = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id", "label").agg(F.max("text").alias("text")).toArrow().sort_by("doc_id")
    return rows.column("text").to_pylist(), rows.column("label").to_numpy().astype(int)


def logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, label: np.ndarray,
             n_columns: int, penalty: float, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and intercept of L2-penalised logistic regression on sparse values, by accelerated gradients.

    Both labels weigh the same in total, however rare one is.
    """
    n = len(label)
    weight = np.where(label == 1, 0.5 * n / max(1, (label == 1).sum()), 0.5 * n / max(1, (label == 0).sum()))
    weights, bias, ahead, ahead_bias = np.zeros(n_columns), 0.0, np.zeros(n_columns), 0.0
    steepest = np.ones(n_columns + 1)
    for _ in range(12):  # power iteration: how much the loss can bend at most
        steepest /= np.linalg.norm(steepest)
        raw = np.bincount(rows, values * steepest[columns], n) + steepest[-1]
        steepest = np.append(np.bincount(columns, values * (weight * raw)[rows], n_columns), weight @ raw)
    curve = 0.3 * np.linalg.norm(steepest) + penalty
    for step in range(1, steps + 1):
        raw = np.bincount(rows, values * ahead[columns], n) + ahead_bias
        gap = weight * (1 / (1 + np.exp(-np.clip(raw, -500, 500))) - label)
        new = ahead - (np.bincount(columns, values * gap[rows], n_columns) + penalty * ahead) / curve
        new_bias = ahead_bias - gap.sum() / curve
        push = (step - 1) / (step + 2)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)
