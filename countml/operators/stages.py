"""Classifiers with their whole feature chain as Spark ML pipelines that can be saved and loaded.

``CountFeatures`` fits TF-IDF weights, alone or followed by the Anscombe transform and a z-score, and
turns into ``SQLTransformer`` stages with the fitted numbers in their statements. So a saved pipeline
holds stages of Spark alone: ``PipelineModel.load`` needs neither the training table nor this package,
and the loaded copy scores tables and streams alike.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from countml.functions.probability import num, sum_sql
from countml.operators.featurize import Standardizer, TazFeatures, Tfidf
from countml.operators.models import probability_columns

CHAINS = {"T": Tfidf, "TAZ": TazFeatures}


def _replaced(columns: list[str], texts: list[str], source: str, drop: tuple[str, ...] = ()) -> str:
    """A query that puts new values into columns and keeps all others."""
    values = ", ".join(f"{text} AS `{c}`" for c, text in zip(columns, texts))
    return f"SELECT * EXCEPT ({', '.join(f'`{c}`' for c in (*columns, *drop))}), {values} FROM {source}"


def _tfidf_stage(fitted: Tfidf) -> SQLTransformer:
    cols = fitted.columns
    weighted = _replaced(cols, [f"CAST(`{c}` AS DOUBLE) * {num(w)}" for c, w in zip(cols, fitted.idf)], "__THIS__")
    norm = f"SELECT *, sqrt({sum_sql([f'`{c}` * `{c}`' for c in cols])}) AS `row norm` FROM ({weighted})"
    return SQLTransformer(statement=_replaced(
        cols, [f"IF(`row norm` > 0D, `{c}` / `row norm`, 0D)" for c in cols], f"({norm})", ("row norm",)))


def _zscore_stage(fitted: Standardizer) -> SQLTransformer:
    texts = [f"(2D * sqrt(`{c}` + 0.375D) - {num(mean)}) / {num(std)}" if std else "0D"
             for c, mean, std in zip(fitted.columns, fitted.mean, fitted.std)]
    return SQLTransformer(statement=_replaced(fitted.columns, texts, "__THIS__"))


class CountFeatures(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces count columns by their features: ``chain`` is ``T`` (TF-IDF) or ``TAZ`` (then Anscombe, z-score)."""

    chain = Param(Params._dummy(), "chain", "T or TAZ", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, chain: str = "T") -> None:
        super().__init__()
        self._setDefault(chain="T")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        fitted = CHAINS[self.getOrDefault(self.chain)].fit(dataset, self.getInputCols())
        if isinstance(fitted, Tfidf):
            return PipelineModel([_tfidf_stage(fitted)])
        return PipelineModel([_tfidf_stage(fitted.tfidf), _zscore_stage(fitted.zscore)])


def softmax_pipeline(columns: list[str], classes: list[str], chain: str = "TAZ", max_iter: int = 300,
                     reg: float = 1e-3) -> Pipeline:
    """Features and a softmax classifier of ``label_idx``; its last stage names the predicted class."""
    return Pipeline(stages=[
        CountFeatures(inputCols=columns, chain=chain), VectorAssembler(inputCols=columns, outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg, standardization=False,
                           labelCol="label_idx"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=classes)])


def class_probabilities(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and one probability column per class, from a fitted or loaded pipeline."""
    return probability_columns(model.transform(rows), "probability", model.stages[-1].getLabels(), keep)
