"""Every stage of the corpus pipeline on a small corpus with repeated rows, nulls and clashing column names."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, lang_pred int, row_key int, mix int, found int, row int"
ITEM = "which of these rivers crosses the most borders on its way to the sea"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up texts: 0 to 59 are clean, then a near copy, a benchmark item, and texts without a letter."""
    rng = random.Random(6)
    texts = [words(rng, 80) for _ in range(60)]
    texts += [texts[3] + " changed", f"{words(rng, 30)} {ITEM} {words(rng, 9)}", None, "12 !"]
    rows = [(i, t, None if i % 3 else "en", f"s{i % 2}", i, i, i, i, i) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[:1], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.dtypes == docs.dtypes, name
        got.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.collect())
        assert docs.filter("lang IS NULL OR mix <> doc_id OR found <> doc_id").count() == 0
    assert kept["language identification"] == [0, *range(62)]
    assert kept["near-duplicates"] == [*range(60), 61]
    assert kept["benchmark decontamination"] == [*range(60)]
    assert set(kept["source mix"]) <= set(range(60)) and len(kept["source mix"]) > 60
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()


def test_language_is_predicted_once(spark, folder):
    got = corpus_pipeline.identify_language(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert got._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
