"""Distributed non-negative matrix factorisation (multiplicative updates).

X ≈ W H with W ≥ 0 (rows × k) and H ≥ 0 (k × columns), fitted by the
multiplicative updates of Lee and Seung for the Frobenius loss.  X, W and H
are all distributed tables: X holds one row per stored entry, W one row per
document and H one row per term, each with k numbers.  Only k × k sums reach
Spark's driver, so neither the documents nor the vocabulary are bounded.

The problem is symmetric, and so is the code: a half pass fixes one factor,
joins it to X, sums the products per row of the other factor and updates that
one ``inner`` times.  The updates of one row need only its own sums and the
k × k products of the fixed factor.

Every update leaves the loss unchanged or lower.  Passes stop when one lowers
the loss by less than ``tol`` times the loss of the first pass, which
happens within 1 / ``tol`` passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from nichescope.session import run_folder
from nichescope.sources.files import delete_folder

EPS = 1e-10


def _names(prefix: str, k: int) -> list[str]:
    return [f"{prefix}{j}" for j in range(k)]


def start_factor(keys: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """``key`` and f0..f(k-1): values in [0.1, 1) from a hash of the key, the
    topic and the seed, so that a rerun starts alike."""
    unit = [F.pmod(F.xxhash64(F.col(key), F.lit(j), F.lit(seed)), F.lit(1 << 31)) / float(1 << 31) for j in range(k)]
    return keys.select(key, *[(0.1 + 0.9 * u).alias(f) for u, f in zip(unit, _names("f", k))])


def gram(factor: DataFrame, k: int) -> np.ndarray:
    """Sums of f_i × f_j over all rows (k × k)."""
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    row = factor.agg(*[F.sum(F.col(f"f{i}") * F.col(f"f{j}")) for i, j in pairs]).first()
    out = np.zeros((k, k))
    for (i, j), v in zip(pairs, row):
        out[i, j] = out[j, i] = v or 0.0
    return out


def _updates(key: str, k: int, inner: int, fixed_gram: np.ndarray):
    """Kernel over rows of (key, f0.., b0..): ``inner`` multiplicative
    updates of f, with b the row's sums against the fixed factor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            f = pdf[_names("f", k)].to_numpy()
            b = pdf[_names("b", k)].to_numpy()
            for _ in range(inner):
                f = f * b / (f @ fixed_gram + EPS)
            out = pd.DataFrame(f, columns=_names("f", k))
            out.insert(0, key, pdf[key].to_numpy())
            out["cross"] = (f * b).sum(axis=1)
            yield out

    return run


def half_pass(matrix: DataFrame, fixed: DataFrame, fixed_key: str, moving: DataFrame, key: str, k: int, inner: int,
              fixed_gram: np.ndarray) -> DataFrame:
    """The updated ``moving`` factor, with each row's part of ⟨X, WH⟩ in
    ``cross``."""
    sums = (matrix.join(fixed, fixed_key).groupBy(key)
            .agg(*[F.sum(F.col("weight") * F.col(f)).alias(b) for f, b in zip(_names("f", k), _names("b", k))]))
    rows = moving.select(key, *_names("f", k)).join(sums, key)
    schema = ", ".join([f"`{key}` {matrix.schema[key].dataType.simpleString()}",
                        *[f"{f} double" for f in _names("f", k)], "cross double"])
    return rows.mapInPandas(_updates(key, k, inner, fixed_gram), schema)


def fit_nmf(spark: SparkSession, matrix: DataFrame, k: int, seed: int, inner: int = 10, tol: float = 1e-4,
            max_passes: int | None = None) -> tuple[DataFrame, DataFrame, list[float]]:
    """Fit both factors to the long-form ``matrix`` (doc_id, term, weight).

    Returns W (doc_id, f0..), H (term, f0..) and the loss after each pass.
    ``max_passes`` ends the fit early, converged or not.  Each factor is
    written in every half pass, which keeps the plan short and costs a lost
    executor no more than one half pass; the copy before it is deleted.
    """
    folder = run_folder(spark, "nmf")
    matrix = matrix.select("doc_id", "term", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    written: dict[str, str] = {}

    def store(factor: DataFrame, name: str, step: int) -> DataFrame:
        path = f"{folder}/{name}-{step}"
        factor.write.parquet(path)
        if name in written:
            delete_folder(spark, written[name])
        written[name] = path
        return spark.read.schema(factor.schema).parquet(path)

    try:
        x_sq = matrix.agg(F.sum(F.col("weight") * F.col("weight"))).first()[0] or 0.0
        w = store(start_factor(matrix.select("doc_id").distinct(), "doc_id", k, seed), "w", 0)
        h = store(start_factor(matrix.select("term").distinct(), "term", k, seed + 1), "h", 0)
        h_gram = gram(h, k)
        losses: list[float] = []
        while max_passes is None or len(losses) < max_passes:
            step = len(losses) + 1
            w = store(half_pass(matrix, h.drop("cross"), "term", w, "doc_id", k, inner, h_gram), "w", step)
            w_gram = gram(w, k)
            h = store(half_pass(matrix, w.drop("cross"), "doc_id", h, "term", k, inner, w_gram), "h", step)
            h_gram = gram(h, k)
            cross = h.agg(F.sum("cross")).first()[0] or 0.0
            losses.append(float(max(x_sq - 2 * cross + np.sum(w_gram * h_gram), 0.0)))
            if len(losses) >= 2 and losses[-2] - losses[-1] <= tol * losses[0]:
                break
        return w.drop("cross"), h.drop("cross"), losses
    finally:
        matrix.unpersist()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
