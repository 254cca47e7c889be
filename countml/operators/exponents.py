"""Exponents that make a product blend of models lose least.

With exponents e, the blend of an id is softmax(sum over models of e * ln p), so its log loss is a
convex function of e. Each step takes the loss, gradient and curvature as sums over all ids, one pass
with partial sums per task, and moves to the best point of the quadratic within the bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countml.operators.ensemble import normalized
from countml.operators.losses import softmax_sql
from countml.sources.sinks import ship_package, write_table

TOLERANCE = 1e-9  # stop when a step promises to lower the loss by less
MAX_STEPS = 60


def blend_inputs(rows: DataFrame, classes: list[str], models: list[str], path: str) -> DataFrame:
    """``label_idx, logs`` for ids with a row from every model: ln p by model name, then class."""
    p = normalized(rows, classes).join(rows.select("id", "model", "label_idx"), ["id", "model"])
    logs = F.array(*[F.ln(c) for c in classes])
    grouped = p.filter(F.col("model").isin(models)).groupBy("id", "label_idx").agg(
        F.array_sort(F.collect_list(F.struct("model", logs.alias("logs")))).alias("rows"))  # one row per model
    return write_table(grouped.filter(F.size("rows") == len(models)).select(
        "label_idx", F.flatten("rows.logs").alias("logs")), path)


def _sums(exponents: np.ndarray, k: int):
    m = len(exponents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + m + m * m)
        for batch in batches:
            if not batch.num_rows:
                continue
            label = batch.column(0).to_numpy()
            logs = batch.column(1).flatten().to_numpy().reshape(-1, m, k)
            z = np.einsum("m,nmk->nk", exponents, logs)
            z -= z.max(axis=1, keepdims=True)
            q = np.exp(z)
            norm = q.sum(axis=1, keepdims=True)
            q /= norm
            each = np.arange(len(label))
            mean = np.einsum("nk,nmk->nm", q, logs)
            total[0] += (np.log(norm[:, 0]) - z[each, label]).sum()
            total[1:m + 1] += (mean - logs[each, :, label]).sum(axis=0)
            total[m + 1:] += (np.einsum("nk,nak,nbk->ab", q, logs, logs, optimize=True) - mean.T @ mean).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "x"])
    return run


def _evaluate(inputs: DataFrame, n: int, exponents: np.ndarray, k: int):
    sums = inputs.mapInArrow(_sums(exponents, k), "at long, x double").groupBy("at").agg(F.sum("x"))
    total = np.array([x for _, x in sorted(sums.collect())]) / n  # as many rows as models squared
    m = len(exponents)
    return total[0], total[1:m + 1], total[m + 1:].reshape(m, m)


def _step(at: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, top: float) -> np.ndarray:
    """The least point of the quadratic within [0, top], coordinate by coordinate."""
    out = at.copy()
    scale = np.diag(curvature) + 1e-12
    for _ in range(5_000):
        last = out.copy()
        for i in range(len(out)):
            slope = gradient[i] + curvature[i] @ (out - at)
            out[i] = np.clip(out[i] - slope / scale[i], 0.0, top)
        if np.abs(out - last).max() < 1e-12:
            break
    return out


def weighted_product(rows: DataFrame, classes: list[str], weights: dict[str, float], keys: list[str]) -> DataFrame:
    """``keys`` and the normalised product of the weighted models' probabilities, each to its model's power."""
    power = F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col("model"))
    logs = (rows.filter(F.col("model").isin(*weights)).withColumn("_power", power)
            .groupBy(*keys).agg(*[F.sum(F.col("_power") * F.ln(c)).alias(c) for c in classes]))
    return logs.select(*keys, *[F.expr(f"{x} AS `{c}`") for x, c in zip(softmax_sql(classes), classes)])


def best_exponents(inputs: DataFrame, n_models: int, k: int, top: float = 3.0
                   ) -> tuple[int, np.ndarray | None, float | None, float | None]:
    """``(ids, exponents, loss, loss with all exponents 1)``; without an id all but the first are None."""
    ship_package(inputs.sparkSession)
    n = inputs.count()
    if not n:
        return 0, None, None, None
    at = np.ones(n_models)
    loss, gradient, curvature = _evaluate(inputs, n, at, k)
    plain = loss
    for _ in range(MAX_STEPS):
        move = _step(at, gradient, curvature, top) - at
        if -(gradient @ move) < TOLERANCE:
            break
        share = 1.0
        while True:  # a convex loss falls along the move once the share is small enough
            tried = _evaluate(inputs, n, at + share * move, k)
            if tried[0] <= loss + 0.1 * share * (gradient @ move) or share < 1e-6:
                break
            share /= 2
        if tried[0] >= loss:
            break
        at = at + share * move
        loss, gradient, curvature = tried
    return n, at, float(loss), float(plain)
