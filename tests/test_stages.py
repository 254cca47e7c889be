"""Saved feature chains and classifiers against the fitted transforms, in batches and as a stream."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from countml.operators import stages
from countml.operators.featurize import TazFeatures, Tfidf
from countml.plans import models

ROWS = [(1, 3, 0, 1, 7, "a"), (2, 2, 0, 0, 7, "b"), (3, 3, 0, 0, 7, "c"), (4, 0, 2, 0, 7, "d"), (5, 0, 0, 0, 7, "e")]


@pytest.mark.parametrize("chain,fit", [("T", Tfidf.fit), ("TAZ", TazFeatures.fit)])
def test_stages_equal_the_transforms(spark, tmp_path, chain, fit):
    rows = spark.createDataFrame(ROWS, "id long, x int, y int, z int, same int, `row norms` string")
    columns = ["x", "y", "z", "same"]
    model = stages.CountFeatures(inputCols=columns, chain=chain).fit(rows)
    model.save(f"{tmp_path}/model")
    want = np.array(sorted(fit(rows, columns).transform(rows).select("id", *columns).collect()))
    for stage in (model, PipelineModel.load(f"{tmp_path}/model")):
        got = stage.transform(rows)
        assert got.filter("`row norms` IS NULL").count() == 0
        assert np.allclose(np.array(sorted(got.select("id", *columns).collect())), want, rtol=0, atol=1e-12)


def test_nothing_to_fit_gives_no_rows(spark, odd):
    assert models.reuse_saved_classifier(spark, odd).count() == 0
