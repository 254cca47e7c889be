"""Row arithmetic, losses and blends on small tables built here (expected values by hand)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countml.functions import probability as P
from countml.operators import ensemble, losses

C3 = ["c1", "c2", "c3"]


def rows(spark, data, cols):
    return spark.createDataFrame(data, cols)


def values(df, cols):
    return [tuple(round(r[c], 6) for c in cols) for r in df.collect()]


def test_normalize_floored_and_raw(spark):
    df = rows(spark, [(1, .2, .2, .4), (2, 2.0, 1.0, 1.0), (3, -.5, .5, .5), (4, 0.0, 0.0, 0.0)], ["id", *C3])
    floored = df.select("id", *[c.alias(n) for c, n in zip(P.normalize(C3), C3)]).orderBy("id")
    assert values(floored, C3) == [(.25, .25, .5), (.5, .25, .25), (0.0, .5, .5),
                                   (0.333333, 0.333333, 0.333333)]
    raw = df.select("id", *[c.alias(n) for c, n in zip(P.normalize(C3, denominator="raw"), C3)]).orderBy("id")
    got = raw.collect()
    assert values(raw.filter("id < 4"), C3) == [(.25, .25, .5), (.25, .25, .25), (0.0, 1.0, 1.0)]
    assert got[3]["c1"] is None  # a zero sum is rejected


def test_sharpen_and_safe_log(spark):
    df = rows(spark, [(1, .2, .2, .4)], ["id", *C3])
    sh = P.sharpened_frame(df, ["id"], C3, 2.0)
    assert values(sh, C3) == [(.166667, .166667, .666667)]
    assert values(P.sharpened_frame(df, ["id"], C3, 1.0), C3) == [(.25, .25, .5)]
    z = rows(spark, [(0.0,), (None,), (-3.0,)], "x double")
    logs = [r[0] for r in z.select(P.safe_log("x")).collect()]
    assert round(logs[0], 6) == -34.538776 and logs[1] is None and round(logs[2], 6) == -34.538776


def test_best_marks_and_threshold(spark):
    df = rows(spark, [(1, .2, .8, .0), (2, 1.0, 0.0, 0.0), (3, .4, .4, .2), (4, .3, .3, .3)], ["id", *C3])
    marks = df.select("id", *[m.alias(c) for m, c in zip(P.best_marks(C3), C3)]).orderBy("id")
    assert [tuple(r[c] for c in C3) for r in marks.collect()] == [(0, 1, 0), (1, 0, 0), (1, 1, 0), (1, 1, 1)]
    th = df.select("id", *[m.alias(c) for m, c in zip(P.threshold_marks(C3), C3)]).orderBy("id")
    assert [tuple(r[c] for c in C3) for r in th.collect()][2] == (0, 0, 0)  # a tie gets no mark
    first = df.select(P.argmax_first(C3).alias("a")).collect()
    assert [r["a"] for r in first] == [1, 0, 0, 0]


def test_signed_log_error_values(spark):
    df = rows(spark, [(1.0, .9), (1.0, .8), (.9, 1.0), (0.0, 1.0), (0.5, 0.5)], "y double, p double")
    got = [round(r[0], 6) for r in df.select(P.signed_log_error("y", "p")).collect()]
    assert got == [0.09531, 0.182322, -0.09531, -0.693147, 0.0]


@pytest.fixture
def two_models(spark):
    # Two models, four rows, three classes; model A ties in row 4.
    a = [(1, .7, .2, .1), (2, .1, .6, .3), (3, .2, .2, .6), (4, .4, .4, .2)]
    b = [(1, .5, .25, .25), (2, .2, .7, .1), (3, .1, .5, .4), (4, .6, .1, .3)]
    labels = {1: 0, 2: 1, 3: 2, 4: 0}
    data = [("A", i, *p, labels[i]) for i, *p in a] + [("B", i, *p, labels[i]) for i, *p in b]
    return spark.createDataFrame(data, ["model", "id", *C3, "label_idx"])


def test_loss_variants(two_models):
    rep = {r["model"]: r for r in losses.loss_report(two_models, C3, ["model"]).collect()}
    expect = {"A": (0.573654, 0.355451, 0.764872, -0.885303, -0.352585, -0.113431),
              "B": (0.619235, 0.386779, 0.825646, -0.905314, -0.301474, -0.108063)}
    for m, (a1, a2, a3, a4, a5, r8) in expect.items():
        r = rep[m]
        assert round(r["multiclass"], 6) == a1
        assert round(r["cellwise"], 6) == a2
        assert round(r["class_mean"], 6) == a3
        assert round(r["distance"], 6) == a4
        assert round(r["residual"], 6) == a5
        assert round(r["signed_error_total"], 6) == r8
        assert r["n_rows"] == 4


def test_doctest_losses(spark):
    # two rows, two classes, truth [[1, 0], [0, 1]]
    cases = [((.9, .1), (.1, .9), 0.105361, 0.105361, -0.240795, -0.219722),
             ((.9, .1), (.2, .8), 0.164252, 0.164252, -0.303655, -0.248491),
             ((.8, .2), (.2, .8), 0.223144, 0.223144, -0.366516, -0.277259)]
    for r1, r2, a2, a3, a4, a5 in cases:
        df = spark.createDataFrame([("m", 1, *r1, 0), ("m", 2, *r2, 1)], ["model", "id", "c1", "c2", "label_idx"])
        r = losses.loss_report(df, ["c1", "c2"], ["model"]).first()
        assert (round(r["cellwise"], 6), round(r["class_mean"], 6)) == (a2, a3)
        assert (round(r["distance"], 6), round(r["residual"], 6)) == (a4, a5)


def test_blends(two_models):
    cur = two_models.drop("label_idx")
    prod, missing = ensemble.blend(cur, C3, ["A", "B"], "product")
    got = {r["id"]: tuple(round(r[c], 6) for c in C3) for r in prod.collect()}
    assert got[1] == (.823529, .117647, .058824)
    assert got[3] == (.055556, .277778, .666667)
    assert missing.count() == 0
    mean, _ = ensemble.blend(cur, C3, ["B", "A"], "mean")
    got = {r["id"]: tuple(round(r[c], 6) for c in C3) for r in mean.collect()}
    assert got[1] == (.6, .225, .175) and got[4] == (.5, .25, .25)
    single, _ = ensemble.blend(cur, C3, ["A"], "product")
    assert {r["id"]: round(r["c1"], 6) for r in single.collect()}[1] == .7


def test_blend_reports_missing_ids(spark):
    df = spark.createDataFrame([("A", 1, .5, .5), ("B", 1, .5, .5), ("A", 2, .9, .1)], ["model", "id", "c1", "c2"])
    blended, missing = ensemble.blend(df, ["c1", "c2"], ["A", "B"], "product")
    assert [r["id"] for r in blended.collect()] == [1]
    assert [(r["id"], r["missing"]) for r in missing.collect()] == [(2, ["B"])]


@pytest.mark.parametrize("truth,ab,ba", [("hard", 0.569881, 0.504764), ("soft", 0.639711, 0.633338)])
def test_coloss(two_models, truth, ab, ba):
    cur = two_models.drop("label_idx").withColumn("written_at", F.lit(dt.datetime(2026, 3, 2)))
    got = {(r["model_a"], r["model_b"]): (r["n_ids"], r["loss"]) for r in ensemble.coloss(cur, C3, truth).collect()}
    assert round(got[("A", "B")][1], 6) == ab and round(got[("B", "A")][1], 6) == ba
    assert got[("A", "A")] == (4, 1.0) and got[("A", "B")][0] == 4


def test_coloss_brute_force_many_partitions(spark):
    # made-up scores for five models over ids with partial overlap, spread over many partitions
    import random
    rng = random.Random(3)
    data = []
    for m in range(5):
        for i in range(200):
            if (i + m) % 3:
                data.append((f"m{m}", i, rng.random(), rng.random(), rng.random()))
    df = (spark.createDataFrame(data, ["model", "id", *C3]).repartition(7)
          .withColumn("written_at", F.lit(dt.datetime(2026, 3, 2))))
    got = {(r["model_a"], r["model_b"]): r["loss"] for r in ensemble.coloss(df, C3).collect()}
    import math
    by = {}
    for m, i, *s in data:
        fl = [max(x, 1e-15) for x in s]
        t = sum(fl)
        by[(m, i)] = [min(max(x / t, 1e-15), 1 - 1e-15) for x in fl]
    for a in range(5):
        for b in range(5):
            if a == b:
                continue
            tot, n = 0.0, 0
            for i in range(200):
                if (f"m{a}", i) in by and (f"m{b}", i) in by:
                    pa, pb = by[(f"m{a}", i)], by[(f"m{b}", i)]
                    top = max(pa)
                    for k in range(3):
                        y = 1.0 if pa[k] == top else 0.0
                        tot += y * math.log(pb[k]) + (1 - y) * math.log(1 - pb[k])
                    n += 1
            assert abs(got[(f"m{a}", f"m{b}")] - (-tot / (3 * n))) < 1e-9
    upper = {(r["model_a"], r["model_b"]): r["loss"] for r in ensemble.coloss(df, C3, upper_only=True).collect()}
    assert upper[("m3", "m1")] == pytest.approx(got[("m1", "m3")])


def test_current_rows_pick_latest_then_largest(spark):
    from countml.operators.prep import current_rows
    t1, t2 = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)
    df = spark.createDataFrame([
        ("m", 1, .1, .9, t1), ("m", 1, .2, .8, t2), ("m", 1, .3, .7, t2), ("m", 1, None, .1, t2),
        ("m", 2, .5, .5, t1), ("m", 2, .5, .5, t1)], ["model", "id", "c1", "c2", "written_at"])
    got = {r["id"]: (r["c1"], r["c2"]) for r in current_rows(df, ["c1", "c2"]).collect()}
    assert got == {1: (.3, .7), 2: (.5, .5)}
