"""Plan shape: row arithmetic stays in the JVM, and shuffles happen only where a job groups."""

import pytest

from countml.plans import blending, evaluation

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [evaluation.loss_report, evaluation.model_leaderboard, blending.blend_product,
                                 evaluation.sharpen_sweep_loss])
def test_loss_and_blend_jobs_have_no_python(spark, sf001, static_plans, job):
    plan = physical(job(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES)


def test_blend_shuffles_predictions_once_by_id(spark, sf001, static_plans):
    plan = physical(blending.blend_product(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "(id#" in exchanges[0]


def test_scan_prunes_columns_and_pushes_filters(spark, sf001, static_plans):
    plan = physical(evaluation.loss_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(Class_1)" in plan
    assert "ReadSchema: struct<id:bigint,target:string>" in plan
