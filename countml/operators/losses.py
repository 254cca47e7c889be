"""Log-loss variants, leaderboards and confusion counts.

Each loss is computed as per-row terms (narrow column expressions) followed by
one grouped aggregate, so a report over many models is one scan with a
partial (map-side) aggregate and a shuffle of a few rows per model. ``p`` is a
probability row already within [eps, 1 - eps]; ``y`` is the one-hot truth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countml.constants import EPS
from countml.functions.probability import (clip_sql, expr, exprs, indicator_sql, normalize_sql, pick_sql, q,
                                          signed_log_error_sql, sum_sql)


def row_terms(p: list[str], label_idx: str, eps: float = EPS) -> dict[str, str]:
    """Per-row contributions of every loss variant, as SQL text over probability expressions."""
    k = len(p)
    p = [q(x) for x in p]
    y = indicator_sql(label_idx, k)
    lp = [f"ln({x})" for x in p]
    l1p = [f"ln(1D - {x})" for x in p]
    return {
        "true_lp": pick_sql(lp, label_idx),
        "cell": sum_sql([f"{y[j]} * {lp[j]} + (1D - {y[j]}) * {l1p[j]}" for j in range(k)]),
        "resid": sum_sql([f"({y[j]} - {p[j]}) * {lp[j]}" for j in range(k)]),
        "dist": sum_sql([f"abs({y[j]} - {p[j]}) * abs({lp[j]})" for j in range(k)]),
        "signed": sum_sql([signed_log_error_sql(y[j], p[j], eps) for j in range(k)]),
    }


LOSS_COLUMNS = ["cellwise", "multiclass", "class_mean", "residual", "distance", "signed_error_total"]


def _probabilities(df: DataFrame, keep: list[str], prob_cols: list[str], normalized: bool,
                   eps: float) -> DataFrame:
    """Stage the clipped probability row as its own columns ``_p0 .. _p{K-1}``."""
    p = [clip_sql(c, eps, 1.0 - eps) for c in prob_cols] if normalized else normalize_sql(prob_cols, eps)
    return df.select(*keep, *exprs(p, [f"_p{j}" for j in range(len(prob_cols))]))


def loss_report(df: DataFrame, prob_cols: list[str], group_cols: list[str],
                label_idx: str = "label_idx", normalized: bool = False, eps: float = EPS) -> DataFrame:
    """All loss variants per group in one pass.

    ``prob_cols`` hold raw scores, normalised here unless ``normalized``.
    Output: group columns, n_rows, cellwise, multiclass, class_mean, residual,
    distance and signed_error_total.
    """
    k = len(prob_cols)
    staged = _probabilities(df, [*group_cols, label_idx], prob_cols, normalized, eps)
    terms = row_terms([f"_p{j}" for j in range(k)], label_idx, eps)
    per_row = staged.select(*group_cols, *exprs(list(terms.values()), [f"_{n}" for n in terms]))
    return per_row.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"-sum(_cell) / (count(*) * {k}) AS cellwise"),
        F.expr("-sum(_true_lp) / count(*) AS multiclass"),
        F.expr(f"-sum(_true_lp) / {k} AS class_mean"),
        F.expr("-sum(_resid) / count(*) AS residual"),
        F.expr("-sum(_dist) / count(*) AS distance"),
        F.expr("sum(_signed) AS signed_error_total"))


def multiclass_loss(df: DataFrame, prob_cols: list[str], group_cols: list[str],
                    label_idx: str = "label_idx", normalized: bool = False,
                    eps: float = EPS) -> DataFrame:
    """-(1/N) sum ln p_true per group: ``group..., n_rows, log_loss``."""
    k = len(prob_cols)
    staged = _probabilities(df, [*group_cols, label_idx], prob_cols, normalized, eps)
    return (staged.select(*group_cols, expr(f"ln({pick_sql([f'_p{j}' for j in range(k)], label_idx)})", "_lp"))
            .groupBy(*group_cols)
            .agg(F.expr("count(*) AS n_rows"), F.expr("-avg(_lp) AS log_loss")))


def leaderboard(df: DataFrame, prob_cols: list[str], label_idx: str = "label_idx",
                eps: float = EPS) -> DataFrame:
    """Per model: n_rows, multiclass log_loss, accuracy and rank (1 = best).

    A row is accurate when the truth class holds the unique largest
    probability. The rank is computed over one row per model, so the final
    window sees only as many rows as there are models.
    """
    k = len(prob_cols)
    staged = _probabilities(df, ["model", label_idx], prob_cols, False, eps)
    p = [f"_p{j}" for j in range(k)]
    top = f"greatest({', '.join(p)})"
    n_top = sum_sql([f"CAST({x} = {top} AS INT)" for x in p])
    true_p = pick_sql(p, label_idx)
    scored = staged.select("model", expr(f"ln({true_p})", "_lp"),
                           expr(f"CAST({true_p} = {top} AND {n_top} = 1 AS DOUBLE)", "_hit"))
    per_model = scored.groupBy("model").agg(
        F.expr("count(*) AS n_rows"), F.expr("-avg(_lp) AS log_loss"), F.expr("avg(_hit) AS accuracy"))
    from pyspark.sql import Window
    w = Window.orderBy("log_loss")  # one row per model
    return per_model.withColumn("rank", F.rank().over(w).cast("int"))


def confusion(df: DataFrame, prob_cols: list[str], classes: list[str],
              label: str = "label") -> DataFrame:
    """Rows per (model, true class, predicted class); predicted is the first argmax."""
    from countml.functions.probability import argmax_first
    names = F.array(*[F.lit(c) for c in classes])
    return (df.select("model", F.col(label).alias("true_class"),
                      F.element_at(names, argmax_first(prob_cols) + 1).alias("predicted_class"))
            .groupBy("model", "true_class", "predicted_class")
            .agg(F.count("*").alias("n_rows")))


def sharpen_sweep(df: DataFrame, prob_cols: list[str], exponents: list[float],
                  label_idx: str = "label_idx", eps: float = EPS) -> DataFrame:
    """Multiclass log loss per model after sharpening with each exponent.

    The exponents are a fixed short list, so each becomes its own column of
    per-row terms and one aggregate covers them all; the result is then
    unpivoted to one row per (model, exponent).
    """
    from countml.functions.probability import normalized_frame
    keep = ["model", label_idx]
    once = normalized_frame(df, keep, prob_cols, eps)
    names = {e: [f"_e{i}_{j}" for j in range(len(prob_cols))] for i, e in enumerate(exponents)}
    powered = once.select(*keep, *[expr(f"pow(`{c}`, {float(e)!r}D)", n)
                                   for e in exponents for c, n in zip(prob_cols, names[e])])
    terms = powered
    for e in exponents:
        terms = normalized_frame(terms, [c for c in terms.columns if c not in names[e]], names[e], eps)
    lps = [expr(f"ln({clip_sql(pick_sql(names[e], label_idx), eps, 1.0 - eps)})", f"_lp{i}")
           for i, e in enumerate(exponents)]
    agg = (terms.select("model", *lps).groupBy("model")
           .agg(F.count("*").alias("n_rows"),
                *[(-F.avg(f"_lp{i}")).alias(f"_l{i}") for i in range(len(exponents))]))
    pairs = F.array(*[F.struct(F.lit(float(e)).alias("exponent"), F.col(f"_l{i}").alias("log_loss"))
                      for i, e in enumerate(exponents)])
    return (agg.select("model", "n_rows", F.explode(pairs).alias("x"))
            .select("model", "x.exponent", "n_rows", "x.log_loss"))


def prior_loss(truth_df: DataFrame, classes: list[str], eps: float = EPS) -> DataFrame:
    """Loss of always predicting the class shares of the truth ids.

    Output per template class: class, n_ids, share, log_loss. The loss is the
    entropy of the shares, computed from the per-class counts (K rows).
    """
    counts = truth_df.groupBy("label").agg(F.count("*").alias("n"))
    listed = (truth_df.sparkSession.range(1)
              .select(F.posexplode(F.array(*[F.lit(c) for c in classes])).alias("pos", "class")))
    joined = listed.join(F.broadcast(counts), listed["class"] == counts["label"], "left")  # K rows
    from pyspark.sql import Window
    w = Window.partitionBy()  # over the K class rows only
    total = F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w)
    share = F.coalesce(F.col("n"), F.lit(0)) / total
    with_share = joined.select("pos", "class", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_ids"),
                               share.alias("share"))
    ll = -F.sum(F.col("share") * F.log(F.greatest(F.col("share"), F.lit(eps)))).over(w)
    return with_share.withColumn("log_loss", ll).orderBy("pos").drop("pos")


Normalizer = Callable[[list[str]], list[str]]


def softmax_sql(cols: list[str]) -> list[str]:
    """e^score over its row sum, as SQL text; the row maximum is taken off first, which changes nothing."""
    top = f"greatest({', '.join(q(c) for c in cols)})"
    powers = [f"exp({q(c)} - {top})" for c in cols]
    return [f"{x} / {sum_sql(powers)}" for x in powers]


NORMALIZERS: dict[str, Normalizer] = {"default": normalize_sql, "none": lambda cols: cols}


def compare_normalizers(df: DataFrame, prob_cols: list[str], normalizers: dict[str, Normalizer],
                        eps: float = EPS) -> DataFrame:
    """``model, normalizer, n_rows, multiclass, cellwise`` of the same scores under each normaliser.

    A normaliser turns the names of the score columns into SQL text for as many probabilities.
    """
    ways = [f"struct('{name}' AS normalizer, array({', '.join(f'CAST({x} AS DOUBLE)' for x in how(prob_cols))}) AS p)"
            for name, how in normalizers.items()]
    rows = df.select("model", "label_idx", F.expr(f"inline(array({', '.join(ways)}))"))
    p = rows.select("model", "normalizer", "label_idx", *[F.col("p")[j].alias(c) for j, c in enumerate(prob_cols)])
    return loss_report(p, prob_cols, ["model", "normalizer"], normalized=True, eps=eps).select(
        "model", "normalizer", "n_rows", "multiclass", "cellwise")
