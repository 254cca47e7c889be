"""Cut-point splits, holdout losses, normalisers of the caller and tuned blends against plain computations."""

import numpy as np
import pytest

from countml.functions.probability import normalize_sql
from countml.operators import exponents, losses
from countml.operators.prep import with_split
from countml.plans import blending, evaluation


def test_normalizers_agree_with_plain_losses(spark):
    scores = np.array([[0.2, 0.5, 0.3], [2.0, 0.0, 1.0], [900.0, 1.0, 899.0]])
    truth = [1, 0, 2]
    df = spark.createDataFrame([("m", t, *map(float, s)) for t, s in zip(truth, scores)],
                               "model string, label_idx int, a double, b double, c double")
    found = {r["normalizer"]: r for r in losses.compare_normalizers(
        df, ["a", "b", "c"], {"default": normalize_sql, "none": lambda c: c, "softmax": losses.softmax_sql}).collect()}
    power = np.exp(scores - scores.max(axis=1, keepdims=True))
    floored = np.maximum(scores, 1e-15)
    for name, p in {"default": floored / floored.sum(axis=1, keepdims=True), "none": scores,
                    "softmax": power / power.sum(axis=1, keepdims=True)}.items():
        p = np.clip(p, 1e-15, 1 - 1e-15)
        y = np.eye(3)[truth]
        assert found[name]["multiclass"] == pytest.approx(-np.log(p[y == 1]).mean(), rel=1e-9)
        assert found[name]["cellwise"] == pytest.approx(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean(), rel=1e-9)


def test_a_fitted_id_is_not_held_out(spark):
    rows = spark.createDataFrame([("m", i) for i in range(4)], "model string, id long")
    splits = spark.createDataFrame([("m", 0, "train"), ("m", 0, "holdout"), ("m", 1, "holdout"), ("m", 1, None),
                                    ("m", 2, None)], "model string, id long, split string")
    assert {r["id"]: r["split"] for r in with_split(rows, splits).collect()} == {
        0: "train", 1: "holdout", 2: None, 3: None}


def test_holdout_report_covers_scored_rows_once(spark, sf0001):
    both = evaluation.holdout_loss_report(spark, sf0001).toPandas().groupby("model")["n_rows"].sum()
    every = evaluation.loss_report(spark, sf0001).toPandas().set_index("model")["n_rows"]
    assert (both <= every[both.index]).all()


def test_exponents_lose_least(spark):
    draw = np.random.default_rng(3)
    label = draw.integers(0, 3, 400)
    logs = np.log(draw.dirichlet(np.ones(3), (400, 2)))
    logs[np.arange(400), 0, label] += 1.0  # the first model knows something, the second nothing
    inputs = spark.createDataFrame(list(zip(label.tolist(), logs.reshape(400, -1).tolist())),
                                   "label_idx int, logs array<double>")

    def loss(e):
        z = np.einsum("m,nmk->nk", np.asarray(e), logs)
        return float((np.log(np.exp(z).sum(axis=1)) - z[np.arange(400), label]).mean())

    n, best, least, plain = exponents.best_exponents(inputs, 2, 3)
    assert n == 400 and least == pytest.approx(loss(best)) and plain == pytest.approx(loss([1, 1]))
    grid = min(loss([a, b]) for a in np.linspace(0, 3, 61) for b in np.linspace(0, 3, 61))
    assert least <= grid + 1e-7
    assert exponents.best_exponents(inputs.limit(0), 2, 3) == (0, None, None, None)


def test_submissions_cover_every_template_id(spark, sf0001):
    template = {r["id"] for r in blending.template_ids(spark, sf0001).collect()}
    for job in (blending.complete_submission_csv, blending.tuned_blend_submission):
        found = job(spark, sf0001).toPandas()
        assert found["id"].is_unique and set(found["id"]) == template
        assert np.allclose(found.drop(columns="id").sum(axis=1), 1.0, atol=1e-9)
