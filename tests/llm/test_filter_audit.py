"""Steps of all filter orders against a document-by-document simulation."""

import random
import re
from itertools import permutations

import pytest

from countml.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, mask int, part string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that fail every mix of filters, copies, repeated rows and rows of nulls."""
    rng = random.Random(3)
    texts = [None, "", "one", "A B C"]
    for _ in range(120):
        words = [f"w{rng.randrange(rng.choice((20, 4000)))}" for _ in range(rng.choice((30, 199, 200, 260)))]
        if rng.random() < 0.3:
            words[3] = "a|b"
        text = rng.choice((" ", "\n", "\x0b ")).join(words)
        texts.append(text.upper() if rng.random() < 0.3 else text)
    texts += rng.choices(texts, k=60)
    out = [(i, t, rng.choice(("en", "de", None)), 1, "x") for i, t in enumerate(texts)]
    return out + [out[150], (None, texts[10], "en", 1, "x"), (None, None, None, None, None)]


def failures(rows):
    first = {}
    for i, t, *_ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    for i, t, lang, *_ in rows:
        text = t or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        yield i, lang or "", {f for f, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)),
            i is not None and first[text] < i)) if fails}


def test_steps_match_a_simulation(spark, rows):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 180, 3)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    docs = list(failures(rows))
    assert len({frozenset(f) for _, _, f in docs}) > 12
    want, credit = {}, {}
    for part in {p for _, p, _ in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[1] == part]
            for step, f in enumerate(order, start=1):
                gone = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                failing = [d for d in docs if d[1] == part and f in d[2]]
                credit[part, f] = credit.get((part, f), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(d[2] == {f} for d in failing),
                    sum(labels.get(d[0], (0, 0))[0] for d in gone), sum(labels.get(d[0], (0, 0))[1] for d in gone))
    failed = filter_audit.quality_failures(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = filter_audit.audit(failed, table).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want and len(got) == len(want) == 3 * 600
    assert all(r.shapley == credit[r.part, r.filter_order[r.step - 1]] for r in got)


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.quality_failures(docs.limit(0)), labels).count() == 0
    got = filter_audit.audit(filter_audit.quality_failures(docs), labels)
    assert got.count() == 1800 and got.filter("good_lost + toxic_lost > 0").count() == 0
