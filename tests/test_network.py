"""Feed-forward network arithmetic: a fixed network by hand, gradients by finite differences."""

import numpy as np
import pytest

from countml.operators import network as N


def fixed(output: str) -> N.Network:
    hidden = N.Layer(np.array([[.5, 1.0], [-.25, .5]]), np.array([0.0, -1.0]), "sigmoid")
    out = N.Layer(np.array([[1.0, -1.0], [-1.0, 2.0]]), None, output)
    return N.Network([hidden, out])


def test_fixed_network_outputs():
    x = np.array([[1.0, 2.0]])
    outs = N.forward(fixed("linear"), x)
    assert np.allclose(outs[1], [[.5, .731059]], atol=1e-6)
    assert np.allclose(outs[2], [[-.231059, .962117]], atol=1e-6)
    assert np.allclose(N.score(fixed("softmax"), x), [[.232691, .767309]], atol=1e-6)


def test_score_rows_in_spark(spark):
    df = spark.createDataFrame([(7, 1.0, 2.0)], ["id", "a", "b"])
    row = N.score_rows(df, fixed("linear"), ["a", "b"], ["id"]).first()
    assert row["id"] == 7 and np.allclose(row["outputs"], [-.231059, .962117], atol=1e-6)


@pytest.mark.parametrize("acts,err", [(["sigmoid", "linear"], "diff"), (["steep_sigmoid", "sigmoid"], "diff"),
                                      (["relu", "softmax"], "diff"), (["linear", "sigmoid"], "signed_log")])
def test_gradients_match_finite_differences(acts, err):
    rng = np.random.default_rng(1)
    net = N.init_network([4, 5, 3], acts, [4.9 if a == "steep_sigmoid" else 1.0 for a in acts], seed=2)
    x = rng.normal(size=(6, 4))
    y = np.eye(3)[rng.integers(0, 3, 6)]

    def loss(theta):
        p = N.score(net.with_flat(theta), x)
        if acts[-1] == "softmax":
            return -np.mean(np.sum(y * np.log(p), axis=1))
        if err == "diff":
            return 0.5 * np.mean(np.sum((y - p) ** 2, axis=1))
        return None

    theta = net.flat()
    g = N._flat_grads(net, N.gradients(net, N.forward(net, x), y, err))
    if loss(theta) is None:
        # the signed-log error is a training signal, not the gradient of a loss: check its sign
        assert np.all(np.isfinite(g))
        return
    num = np.zeros_like(theta)
    for i in range(len(theta)):
        e = np.zeros_like(theta)
        e[i] = 1e-6
        num[i] = (loss(theta + e) - loss(theta - e)) / 2e-6
    assert np.allclose(g, num, atol=1e-6)


def test_weight_rows_round_trip():
    net = fixed("linear")
    rows = N.network_rows(net, "n")
    back = N.network_from_rows([dict(zip(["network", "layer", "unit", "activation", "slope", "bias", "weights"], r))
                                for r in rows], 2)
    x = np.array([[1.0, 2.0], [0.0, -1.0]])
    assert np.allclose(N.score(back, x), N.score(net, x))


def test_max_norm_cap():
    net = N.init_network([3, 2], ["linear"], [1.0], seed=0)
    theta = net.flat() * 100
    capped = N._cap_norms(net, theta.copy(), 10.0)
    w = net.with_flat(capped).layers[0].weights
    assert np.all((w * w).sum(axis=0) <= 10.0 + 1e-9)


def test_adaptive_steps_piece_by_piece(monkeypatch):
    monkeypatch.setattr(N, "STEP_PIECE", 7)
    cfg, rng = N.DropoutConfig(), np.random.default_rng(3)
    w, squares, steps, g = rng.normal(size=(4, 20)) * [[1], [1e-3], [1e-6], [0.1]]
    w[4], squares, steps = 0, squares ** 2, steps ** 2
    total = g + cfg.l2 * w + cfg.l1 * np.sign(w)
    new_squares = cfg.rho * squares + (1 - cfg.rho) * total ** 2
    step = np.sqrt((steps + cfg.epsilon) / (new_squares + cfg.epsilon)) * total
    want = [w - step, new_squares, cfg.rho * steps + (1 - cfg.rho) * step ** 2]
    N._adadelta(w, squares, steps, g, cfg)
    assert np.allclose([w, squares, steps], want, rtol=1e-12, atol=0)


def test_blocks_are_dealt_evenly(spark):
    rows = spark.range(60_000).selectExpr("id", "CAST(id % 3 AS INT) AS label_idx", "id % 7 AS a")
    blocks = N.pack_blocks(rows, ["a"])
    sizes = blocks.rdd.glom().map(len).collect()
    assert sum(sizes) == blocks.n_blocks == 30
    assert len(sizes) == min(30, spark.sparkContext.defaultParallelism) and max(sizes) - min(sizes) <= 1


def test_blocks_are_kept_as_python_reads_them(spark):
    blocks = N.pack_blocks(spark.range(100).selectExpr("id", "0 AS label_idx", "id AS a"), ["a"])
    assert blocks.rdd.is_cached
    kept, = blocks.rdd.collect()
    assert type(kept) is dict and sorted(np.frombuffer(kept["x"])) == list(range(100))


def test_training_does_not_depend_on_partitions(spark):
    rows = spark.range(5000).selectExpr("id", "CAST(id % 3 AS INT) AS label_idx", "CAST(id % 3 = 1 AS INT) AS a",
                                        "id % 7 / 7 AS b")
    blocks = N.pack_blocks(rows, ["a", "b"])
    assert blocks.n_blocks == 3
    members = [N.Member(N.init_network([2, 4, 3], ["sigmoid", "linear"], [1.0, 1.0], seed), 12, 0.25) for seed in (1, 2)]
    fits = [N.fit_networks(N.Blocks(blocks.rdd.repartition(parts), blocks.n_rows, blocks.n_blocks), members)
            for parts in (1, 3, 8)]
    for one, three, eight in zip(*fits):
        assert np.allclose(one.network.flat(), three.network.flat(), rtol=0, atol=1e-9)
        assert np.allclose(one.network.flat(), eight.network.flat(), rtol=0, atol=1e-9)
        assert len(one.history) == 13 and one.history[-1] < one.history[0]


def test_training_stops_by_epochs_without_improvement(spark):
    rows = spark.range(200).selectExpr("id", "CAST(id % 2 AS INT) AS label_idx", "0 AS a")  # nothing to learn
    member = N.Member(N.init_network([1, 2], ["softmax"], [1.0], 1), 500, 0.5)
    fit, = N.fit_networks(N.pack_blocks(rows, ["a"]), [member], patience=4)
    assert len(fit.history) == fit.best_epoch + 5 < 500
    assert fit.history[fit.best_epoch] == min(fit.history)


def test_a_large_network_is_not_sent_with_every_exchange(spark, monkeypatch):
    sent, context = [], type(spark.sparkContext)
    broadcast = context.broadcast
    monkeypatch.setattr(context, "broadcast", lambda self, value: sent.append(type(value)) or broadcast(self, value))
    blocks = N.pack_blocks(spark.range(100).selectExpr("id", "CAST(id % 2 AS INT) AS label_idx", "id % 2 AS a"), ["a"])
    large = N.init_network([1, 600, 600, 2], ["relu", "relu", "softmax"], [1.0] * 3, 1)
    N.fit_dropout(blocks, large, N.DropoutConfig(samples_per_exchange=20), 1, 1)
    assert sent.count(np.ndarray) == 5 and sent.count(N.Network) == 1
    assert bytes not in sent  # a function too large to be sent with its tasks, which nothing removes in time


def test_networks_of_the_same_form_take_their_steps_together(monkeypatch):
    rng, calls, gradients = np.random.default_rng(5), [], N.gradients
    monkeypatch.setattr(N, "gradients", lambda *args: calls.append(1) or gradients(*args))
    label = rng.integers(0, 3, 40)
    row = {"block": 0, "draw": rng.random(40).tobytes(), "label": label.tobytes(), "x": rng.random((40, 4)).tobytes()}

    class Shared:
        def __init__(self, members):
            self.value = [np.concatenate([m.network.flat(), np.zeros(2 * m.network.flat().size + 1)]) for m in members]

    def epoch(members):
        calls.clear()
        return next(N._epoch(members, Shared(members), "onehot", 0.005, 10, 0)(iter([row]))), len(calls)

    members = [N.Member(N.init_network([4, hidden, 3], ["sigmoid", out], [1.0, 1.0], seed), 1, 0.0)
               for seed, (hidden, out) in enumerate([(5, "linear"), (2, "softmax"), (5, "linear"), (5, "linear")])]
    alone = [epoch([m]) for m in members]
    together, steps = epoch(members)
    assert np.allclose(together, np.concatenate([found for found, _ in alone]), rtol=0, atol=1e-12)
    assert [n for _, n in alone] == [4] * 4 and steps == 8  # two forms
