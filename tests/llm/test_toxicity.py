"""The toxicity network: gradients, windows and accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countml.llm import toxicity
from countml.llm.toxicity import ToxicityNetwork


def network(dtype=np.float32):
    """Random weights everywhere, so that every word counts."""
    out, rng = ToxicityNetwork(3, dtype), np.random.default_rng(4)
    for name, w in out.weights.items():
        w[...] = rng.normal(0, 0.5, w.shape)
    return out


def test_gradients_match_differences():
    net = network(np.float64)
    features = toxicity._word_features(["one", "two", "a", "oneself"])
    tokens = np.array([[0, 1, 2, 3, 0], [3, 1, 4, 4, 4], [2, 4, 4, 4, 4]])  # 4 is padding
    args = features, tokens, np.array([1, 0, 1]), np.array([0.5, 0.3, 0.2])
    _, grads, rows = net.gradients(*args)
    rng = np.random.default_rng(1)
    for name, g in grads.items():
        for _ in range(5):
            at = tuple(rng.integers(n) for n in g.shape)
            place = (rows[name][at[0]], *at[1:]) if name in rows else at
            before, losses = net.weights[name][place], []
            for step in (1e-5, -1e-5):
                net.weights[name][place] = before + step
                losses.append(net.gradients(*args)[0])
            net.weights[name][place] = before
            assert g[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-8), name


def test_score_is_that_of_the_worst_window():
    rng = random.Random(2)
    net = network()
    texts = [" ".join("".join(rng.choices("abcdef", k=rng.randint(1, 9))) for _ in range(n)) for n in
             (1, 5, 47, 48, 49, 84, 85, 400)]
    got = net.predict(pa.array([*texts, None, "", "12 !"]))
    for text, score in zip(texts, got):
        words = text.split()
        starts = range(0, max(1, len(words) - toxicity.WINDOW + toxicity.STRIDE), toxicity.STRIDE)
        assert starts[-1] + toxicity.WINDOW >= len(words)
        each = [net.predict(pa.array([" ".join(words[i:i + toxicity.WINDOW])]))[0] for i in starts]
        assert score == pytest.approx(max(each), abs=1e-5)
    assert list(got[-3:]) == [0, 0, 0]


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts; toxic ones hold a made-up insult, half of them in a form not seen before."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijk", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=rng.choice((10, 60, 200)))
        if i % 4 == 0:
            for _ in range(1 + len(words) // 60):
                words[rng.randrange(len(words))] = "zwump" + "".join(rng.choices("abcdefghijk", k=rng.randint(0, 3)))
        rows.append((i, " ".join(words), int(i % 4 == 0), "x"))
    return rows


def test_held_out_texts_are_recognised(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, toxic int, label string")
    net = toxicity.fit(docs.drop("toxic"), docs.filter("doc_id % 3 <> 1").select("doc_id", "toxic"), max_documents=400)
    got = docs.select("doc_id", "toxic", (toxicity.score(net, spark, F.col("text")) >= toxicity.TOXIC).alias("p")).collect()
    held = [r for r in got if r.doc_id % 3 == 1]
    assert np.mean([r.p for r in held if r.toxic]) > 0.9 and np.mean([r.p for r in held if not r.toxic]) < 0.05


def test_odd_and_empty_tables(spark, corpus):
    docs = spark.createDataFrame([(1, None), (None, "one two"), (2, ""), (2, ""), (3, "one")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 0)], "doc_id long, toxic int")
    assert toxicity.fit(docs, labels) is None and toxicity.fit(docs.limit(0), labels.limit(0)) is None
    for net in (None, network()):
        got = docs.select("text", toxicity.score(net, spark, F.col("text")).alias("s")).collect()
        assert len(got) == 5 and all((r.s > 0) == (net is not None and bool(r.text)) for r in got)
        assert docs.limit(0).select(toxicity.score(net, spark, F.col("text"))).count() == 0
