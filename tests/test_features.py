"""Feature transforms on small tables built here, and the exact quantile job against NumPy."""

import numpy as np
import pytest

from countml.operators.describe import describe, exact_quantiles
from countml.operators.featurize import Pca, Standardizer, Tfidf, anscombe

COLS = ["feat_1", "feat_2", "feat_3"]


@pytest.fixture
def counts(spark):
    data = [(1, 3, 0, 1), (2, 2, 0, 0), (3, 3, 0, 0), (4, 0, 2, 0), (5, 0, 0, 0)]
    return spark.createDataFrame(data, ["id", *COLS])


def test_tfidf_weights_and_rows(counts):
    model = Tfidf.fit(counts, COLS)
    assert [round(x, 6) for x in model.idf] == [1.405465, 2.098612, 2.098612]
    out = {r["id"]: tuple(round(r[c], 6) for c in COLS) for r in model.transform(counts, ["id"]).collect()}
    assert out[1] == (0.89524, 0.0, 0.445585)
    assert out[2] == (1.0, 0.0, 0.0) and out[4] == (0.0, 1.0, 0.0)
    assert out[5] == (0.0, 0.0, 0.0)  # an all-zero row stays zero
    table = {r["column"]: r for r in Tfidf.weights_table(counts, COLS).collect()}
    assert table["feat_1"]["df"] == 3 and round(table["feat_2"]["idf"], 6) == 2.098612


def test_standardize_first_column(counts):
    model = Standardizer.fit(counts, COLS)
    out = {r["id"]: round(r["feat_1"], 6) for r in model.transform(counts, ["id"]).collect()}
    assert out == {1: 0.923133, 2: 0.263752, 3: 0.923133, 4: -1.055009, 5: -1.055009}


def test_standardize_constant_and_single_row(spark):
    df = spark.createDataFrame([(1, 5, 1)], ["id", "feat_1", "feat_2"])
    model = Standardizer.fit(df, ["feat_1", "feat_2"])
    row = model.transform(df, ["id"]).first()
    assert (row["feat_1"], row["feat_2"]) == (0.0, 0.0)


def test_anscombe_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,)], ["feat_1"])
    got = [round(r[0], 6) for r in df.select(anscombe(["feat_1"], 2.0)[0]).collect()]
    assert got == [1.224745, 2.345208, 3.082207, 3.674235]
    half = [r[0] for r in df.select(anscombe(["feat_1"], 1.0)[0]).collect()]
    assert half == pytest.approx([(v + 0.375) ** 0.5 for v in range(4)], abs=1e-12)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    cols = [f"f{i}" for i in range(6)]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], ["id", *cols])
    model = Pca.fit(df, cols, 3)
    got = np.array([[r[f"pc_{j}"] for j in range(3)] for r in model.transform(df, ["id"]).orderBy("id").collect()])
    xc = x - x.mean(axis=0)
    w, v = np.linalg.eigh(np.cov(xc, rowvar=False))
    v = v[:, np.argsort(w)[::-1][:3]]
    for j in range(3):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    assert np.allclose(got, xc @ v, atol=1e-6)
    assert np.allclose(got.mean(axis=0), 0, atol=1e-9)


def test_exact_quantiles_brute_force(spark):
    rng = np.random.default_rng(9)
    data = [("a", float(v)) for v in rng.integers(0, 5, 1000)]          # many repeats
    data += [("b", float(v)) for v in rng.normal(size=777)]             # continuous
    data += [("c", 4.0)]                                                # a single value
    data += [("d", float(v)) for v in [1, 2]]                            # two values
    df = spark.createDataFrame(data, ["g", "value"]).repartition(13)
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, ["g"]).collect()}
    for g in "abcd":
        vals = np.array([v for k, v in data if k == g])
        want = np.quantile(vals, [0.25, 0.5, 0.75])  # linear interpolation at f (n - 1)
        assert np.allclose(got[g], want), g
    narrowed = exact_quantiles(df, ["g"], most_between=1)  # by further grids inside the first one's bounds
    assert {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in narrowed.collect()} == got
    summary = {r["g"]: r for r in describe(df, ["g"]).collect()}
    assert summary["c"]["std"] is None and summary["c"]["count"] == 1


def test_exact_quantiles_of_many_uneven_values(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([np.exp(rng.normal(size=60_000) * 20), -rng.random(30_000), np.full(30_000, 0.5)])
    df = spark.createDataFrame([(1, float(v)) for v in x], ["g", "value"]).repartition(7)
    for most in (1, 1_000_000):
        row = exact_quantiles(df, ["g"], (0.0, 0.001, 0.25, 0.6, 0.999, 1.0), most_between=most).first()
        assert np.allclose(row[1:], np.quantile(x, [0.0, 0.001, 0.25, 0.6, 0.999, 1.0]), rtol=1e-12)


def test_tfidf_projection_is_narrow(counts):
    plan = Tfidf.fit(counts, COLS).transform(counts, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan
