"""CSV files: what is written comes back, odd lines are set aside, foreign headers are refused."""

import tempfile

import pytest

from compare import rows
from countml.sources.csv import read_count_csv, read_prediction_csv, write_csv


def _folder() -> str:
    return f"{tempfile.mkdtemp(prefix='countml-csv-')}/table"


def test_counts_round_trip_and_unusable_lines(spark):
    labels = [" Class_1 ", 'a "quoted", label', "two\nlines", "back\\slash", "", None, "é"]  # made up for the test
    given = [(i, 2, 3, t) for i, t in enumerate(labels)] + [(0, 2, 3, " Class_1 "), (8, None, 3, "x"), (None, 1, 1, "x")]
    path = _folder()
    write_csv(spark.createDataFrame(given, "id long, feat_1 int, feat_2 int, target string"), path)
    found, aside = read_count_csv(spark, path, n_features=2)
    want = [(i, [2.0, 3.0], t or None) for i, _, _, t in given[:8]]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, want))
    assert {(r["id"], r["feat_1"]) for r in aside.collect()} == {("8", None), (None, "1")}


def test_counts_with_another_header_stop_the_load(spark):
    path = _folder()
    write_csv(spark.createDataFrame([(1, 2, 3, "x")], "id long, feat_2 int, feat_1 int, target string"), path)
    with pytest.raises(Exception, match="(?i)header"):
        read_count_csv(spark, path, n_features=2)[0].collect()


def test_predictions_of_a_folder_equal_those_of_its_files(spark):
    classes = ["A", "B"]
    given = [("m/1+ %é.csv", 1, 0.1, 1 / 3), ("m/1+ %é.csv", 1, 0.1, 1 / 3), ("plain", None, 1e-300, None)]
    table = spark.createDataFrame(given, "model string, id long, A double, B double")
    path = _folder()
    write_csv(table.repartition("model"), path, ["model"])
    write_csv(table.select("id", "B", "A").coalesce(1), f"{path}/model=swapped")
    found, rejected = read_prediction_csv(spark, path, classes)
    assert rows(found.toPandas(), found.columns, 17) == rows(table.toPandas(), found.columns, 17)
    assert [r["model"] for r in rejected.collect()] == ["swapped"]
    files = [f for f in table.sparkSession.read.csv(path, header=True).inputFiles() if "swapped" not in f]
    from urllib.parse import unquote
    listed, none = read_prediction_csv(spark, [unquote(f) for f in files], classes)
    assert rows(listed.toPandas(), found.columns, 17) == rows(found.toPandas(), found.columns, 17)
    assert none.count() == 0
