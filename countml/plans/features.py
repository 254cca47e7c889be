"""Feature jobs over the count tables: fitted weights, transformed rows, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.operators import describe as D
from countml.operators.featurize import Pca, Standardizer, TazFeatures, Tfidf, anscombe as anscombe_cols, as_array
from countml.operators.prep import clean_count_rows
from countml.sources.tables import feature_columns, load


def _train_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    train = load(spark, data_dir, "train_counts")
    return clean_count_rows(train), feature_columns(train)


def tfidf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and smoothed IDF of every count column over training rows."""
    rows, feats = _train_rows(spark, data_dir)
    return Tfidf.weights_table(rows, feats)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows weighted by IDF and scaled to unit length."""
    rows, feats = _train_rows(spark, data_dir)
    model = Tfidf.fit(rows, feats)
    return model.transform(rows, ["id"]).select("id", as_array(feats).alias("features"))


def tfidf_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF fitted on training rows, applied unchanged to distinct clean test rows."""
    rows, feats = _train_rows(spark, data_dir)
    model = Tfidf.fit(rows, feats)
    test = clean_count_rows(load(spark, data_dir, "test_counts"))
    return model.transform(test, ["id"]).select("id", as_array(feats).alias("features"))


def anscombe(spark: SparkSession, data_dir: str, scale: float = 2.0) -> DataFrame:
    """scale * sqrt(x + 3/8) of every count of the training rows."""
    rows, feats = _train_rows(spark, data_dir)
    return rows.select("id", F.array(*anscombe_cols(feats, scale)).alias("features"))


def standardize_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column mean, sample deviation and constancy over training rows."""
    rows, feats = _train_rows(spark, data_dir)
    return Standardizer.stats(rows, feats)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count column as a z-score over the training rows (constant columns give 0)."""
    rows, feats = _train_rows(spark, data_dir)
    model = Standardizer.fit(rows, feats)
    return model.transform(rows, ["id"]).select("id", as_array(feats).alias("features"))


def taz_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF, Anscombe of the weights, then a z-score, all fitted on training rows."""
    rows, feats = _train_rows(spark, data_dir)
    model = TazFeatures.fit(rows, feats)
    return model.transform(rows.select("id", *feats)).select("id", as_array(feats).alias("features"))


def pca(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Centred TF-IDF training rows projected on their top principal components."""
    rows, feats = _train_rows(spark, data_dir)
    if rows.isEmpty():  # no clean training row: nothing to project
        return spark.createDataFrame([], "id bigint, pcs array<double>")
    weighted = Tfidf.fit(rows, feats).transform(rows, ["id"])
    model = Pca.fit(weighted, feats, k)
    names = [f"pc_{j}" for j in range(k)]
    return model.transform(weighted, ["id"]).select("id", as_array(names).alias("pcs"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, deviation, extremes and interpolated quartiles per count column."""
    train = load(spark, data_dir, "train_counts")
    return D.describe(D.long_form(train, feature_columns(train)), ["column"], exact=True)


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``describe_columns`` but with sketch-based quartiles (mergeable, bounded memory)."""
    train = load(spark, data_dir, "train_counts")
    return D.describe(D.long_form(train, feature_columns(train)), ["column"], exact=False)
