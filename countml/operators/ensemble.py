"""Blending probability tables and comparing models with each other.

Inputs are current prediction rows ``model, id, Class_1..Class_K``, hash
partitioned by id (see ``prep.current_rows``), so grouping by id needs no
further shuffle.

Blends group the listed models' rows by id. Products are taken in log space,
``exp(sum ln p)``, which is the product itself without intermediate underflow.

The model-to-model loss matrix is a sum over ids of bilinear terms between one
model's truth vector and another's log-probabilities. Instead of joining every
model's row with every other model's row of the same id, each partition turns
its rows into dense per-id matrices and adds their products with NumPy; only
an M x M block of partial sums per partition is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countml.constants import EPS
from countml.functions import probability as P
from countml.operators.prep import current_rows
from countml.sources.sinks import ship_package


def normalized(cur: DataFrame, classes: list[str], eps: float = EPS) -> DataFrame:
    p = P.normalize(classes, eps)
    return cur.select("model", "id", *[c.alias(n) for c, n in zip(p, classes)])


def model_names(df: DataFrame) -> list[str]:
    """Distinct model names (one small aggregate; as many rows as models)."""
    return sorted(r[0] for r in df.select("model").distinct().collect())


def widest_models(cur: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` models with the most current ids (ties by name): the default blend."""
    counts = cur.groupBy("model").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "model")
    return [r[0] for r in counts.limit(n).collect()]  # top-n of one row per model


def _listed(cur: DataFrame, models: list[str] | None) -> tuple[DataFrame, list[str]]:
    if models is None:
        models = widest_models(cur)
    models = sorted(set(models))
    if not models:
        raise ValueError("list at least one model")
    return cur.filter(F.col("model").isin(*models)), models


def blend(cur: DataFrame, classes: list[str], models: list[str] | None = None,
          how: str = "product", eps: float = EPS) -> tuple[DataFrame, DataFrame]:
    """Blend the listed models over ids every one of them predicts.

    ``models`` defaults to the three models with the most current ids.

    ``how``: ``product`` (normalise each row, multiply cell by cell, normalise
    the product), ``mean`` or ``sum`` (of the normalised rows). Returns
    ``(blended, incomplete)`` where ``incomplete`` lists ids some listed model
    lacks, with the missing model names.
    """
    rows, models = _listed(cur, models)
    m = len(models)
    p = normalized(rows, classes, eps)
    if how == "product":
        cells = [F.sum(F.log(F.col(c))).alias(c) for c in classes]
    elif how in ("mean", "sum"):
        cells = [F.sum(F.col(c)).alias(c) for c in classes]
    else:
        raise ValueError(f"unknown blend {how!r}; use 'product', 'mean' or 'sum'")
    grouped = p.groupBy("id").agg(F.count("*").alias("_m"), F.collect_set("model").alias("_models"),
                                  *cells)
    complete = grouped.filter(F.col("_m") == m)
    if how == "product":
        out = P.normalize([f"exp(`{c}`)" for c in classes], eps)
    elif how == "mean":
        out = [F.col(c) / F.lit(float(m)) for c in classes]
    else:
        out = [F.col(c) for c in classes]
    blended = complete.select("id", *[c.alias(n) for c, n in zip(out, classes)])
    incomplete = grouped.filter(F.col("_m") < m).select(
        "id", F.array_except(F.array(*[F.lit(x) for x in models]), F.col("_models")).alias("missing"))
    return blended, incomplete


def blend_loss(blended: DataFrame, truth: DataFrame, classes: list[str], eps: float = EPS) -> DataFrame:
    """One row: n_rows and the multiclass log loss of a blend on truth ids."""
    rows = blended.join(truth, "id")
    p_true = P.clip(P.pick_sql(classes, "label_idx"), eps, 1.0 - eps)
    return rows.select(F.log(p_true).alias("_lp")).agg(
        F.count("*").alias("n_rows"), (-F.avg("_lp")).alias("log_loss"))


_PAIR_SCHEMA = T.StructType([
    T.StructField("model_a", T.StringType()),
    T.StructField("model_b", T.StringType()),
    T.StructField("s", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def _pair_sums(models: list[str], k: int, upper_only: bool):
    """Per-partition partial sums of the loss matrix (a NumPy block per batch)."""
    index = {m: i for i, m in enumerate(models)}
    size = len(models)
    ucols = [f"u{j}" for j in range(k + 1)]
    vcols = [f"v{j}" for j in range(k + 1)]

    def add(pdf: pd.DataFrame, s: np.ndarray, n: np.ndarray) -> None:
        ids = pd.factorize(pdf["id"].to_numpy())[0]
        n_ids = int(ids.max()) + 1
        col = pdf["model"].map(index).to_numpy()
        u = np.zeros((k + 1, n_ids, size))
        v = np.zeros((k + 1, n_ids, size))
        u[:, ids, col] = pdf[ucols].to_numpy().T
        v[:, ids, col] = pdf[vcols].to_numpy().T
        s += np.einsum("jia,jib->ab", u, v, optimize=True)
        present = np.zeros((n_ids, size))
        present[ids, col] = 1.0
        n += (present.T @ present).astype(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = np.zeros((size, size))
        n = np.zeros((size, size), dtype=np.int64)
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            # Rows arrive sorted by id; hold back the last id, whose rows may
            # continue in the next batch.
            last = pdf["id"].iloc[-1]
            tail = pdf["id"].to_numpy() == last
            carry = pdf[tail]
            body = pdf[~tail]
            if not body.empty:
                add(body, s, n)
        if carry is not None and not carry.empty:
            add(carry, s, n)
        a, b = np.nonzero(n)
        keep = a < b if upper_only else a != b
        a, b = a[keep], b[keep]
        if len(a) == 0:
            return
        yield pd.DataFrame({"model_a": [models[i] for i in a], "model_b": [models[j] for j in b],
                            "s": s[a, b], "n": n[a, b]})

    return run


def coloss(preds: DataFrame, classes: list[str], truth: str = "hard", upper_only: bool = False,
           eps: float = EPS) -> DataFrame:
    """Cellwise log loss of model b's rows taking model a's rows as truth.

    ``preds`` are raw prediction rows (``model, id, <classes>, written_at``);
    each model's current row per id is used. Selecting the current rows
    hash-partitions them by id, and that partitioning is reused as is: every
    row of one id meets in one partition for the NumPy fold.

    ``truth='hard'`` marks every class where a's normalised row reaches its
    maximum; ``'soft'`` uses a's normalised row itself. Output: one row per
    ordered pair of models including a = b: model_a, model_b, n_ids (shared
    ids; a's own ids on the diagonal) and loss (1.0 on the diagonal, null when
    no id is shared). With ``upper_only`` only pairs a < b are computed and
    each is mirrored to (b, a).
    """
    k = len(classes)
    cur = current_rows(preds, classes)
    models = model_names(cur)
    p = normalized(cur, classes, eps)
    if truth == "hard":
        y = [f"CAST({m} AS DOUBLE)" for m in P.best_marks_sql(classes)]
    elif truth == "soft":
        y = [f"`{c}`" for c in classes]
    else:
        raise ValueError(f"unknown truth {truth!r}; use 'hard' or 'soft'")
    lp = [f"ln(`{c}`)" for c in classes]
    l1p = [f"ln(1D - `{c}`)" for c in classes]
    terms = (P.exprs(y, [f"u{j}" for j in range(k)]) + [P.expr("1D", f"u{k}")]
             + P.exprs([f"{lp[j]} - {l1p[j]}" for j in range(k)], [f"v{j}" for j in range(k)])
             + [P.expr(P.sum_sql(l1p), f"v{k}")])
    staged = p.select("model", "id", *terms).sortWithinPartitions("id")
    ship_package(cur.sparkSession)
    partial = staged.mapInPandas(_pair_sums(models, k, upper_only), _PAIR_SCHEMA)
    sums = partial.groupBy("model_a", "model_b").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    computed = sums.select("model_a", "model_b", F.col("n").alias("n_ids"),
                           (-F.col("s") / (F.col("n") * F.lit(float(k)))).alias("loss"))
    if upper_only:
        computed = computed.unionByName(computed.select(
            F.col("model_b").alias("model_a"), F.col("model_a").alias("model_b"), "n_ids", "loss"))
    own = cur.groupBy("model").agg(F.count("*").alias("n_own"))
    names = F.array(*[F.lit(m) for m in models])
    grid = (cur.sparkSession.range(1)
            .select(F.explode(names).alias("model_a"))
            .select("model_a", F.explode(names).alias("model_b")))  # M x M model names
    diag = F.col("model_a") == F.col("model_b")
    out = (grid.join(F.broadcast(computed), ["model_a", "model_b"], "left")
           .join(F.broadcast(own), F.col("model_a") == F.col("model"), "left"))
    return out.select(
        "model_a", "model_b",
        F.when(diag, F.col("n_own")).otherwise(F.coalesce(F.col("n_ids"), F.lit(0))).cast("long")
        .alias("n_ids"),
        F.when(diag, F.lit(1.0)).otherwise(F.col("loss")).alias("loss"))
