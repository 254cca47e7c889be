"""Writers and keyed merges: partition replacement, idempotent merges, schema checks."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows
from countml.plans import blending
from countml.sources import tables


def test_write_predictions_replaces_only_rewritten_models(spark, sf001):
    path = f"{tempfile.mkdtemp(prefix='countml-table-')}/table"
    full = blending.write_predictions(spark, sf001, table=path)
    first = rows(full.toPandas(), full.columns, 9)  # read now: later writes replace these files
    before = {r["model"]: r["n"] for r in full.groupBy("model").agg(F.count("*").alias("n")).collect()}
    one = sorted(before)[0]
    again = blending.write_predictions(spark, sf001, table=path, models=[one])
    after = {r["model"]: r["n"] for r in again.groupBy("model").agg(F.count("*").alias("n")).collect()}
    assert after == before
    twice = blending.write_predictions(spark, sf001, table=path)
    assert rows(twice.toPandas(), twice.columns, 9) == first


def test_read_counts_checks_schema(spark, sf001):
    rows_df, quarantine = tables.read_counts(spark, sf001)
    assert rows_df.columns == ["id", "features", "label"]
    with pytest.raises(ValueError):
        tables.read_counts(spark, sf001, n_features=92)
