"""Bounded samples of labelled documents for fitting models, and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int
) -> DataFrame:
    """At most ``rows`` labelled documents as ``id``, ``text`` and ``label`` (0 or 1), the same ones on every run.

    Ids are taken in the order of their hashes.  Conflicting labels of one id are
    settled by majority; rows without id or label are left out, and NULL text is ''.
    """
    one = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    one = one.groupBy("id").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    chosen = one.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The chosen ids are at most ``rows`` pairs of numbers.
    return texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"])


def in_training(id_col: str, folds: int, held_out: int) -> tuple[Column, Column]:
    """Conditions on an id for training and for holding out: CRC-32 of its text form modulo ``folds``."""
    rest = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds
    return rest != held_out, rest == held_out


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, ridge: float = 0.02, steps: int = 60) -> np.ndarray:
    """Weights (the last is the bias) by damped Newton steps, drawn towards ``prior`` where data says little."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = prior.astype(float).copy()
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w
