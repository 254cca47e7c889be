"""Fitted feature transforms: TF-IDF, Anscombe, z-score and PCA.

A transform is fitted with one aggregate over the training rows (D numbers
per statistic reach the driver, never rows) and applied as plain column
expressions over the wide ``feat_1..feat_D`` columns, so applying it is a
narrow, code-generated projection that never shuffles. Fitted objects are
reused unchanged on test rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countml.functions.probability import expr, num, sum_sql


def _positive_counts(columns: list[str]) -> list[Column]:
    """Per column, the number of rows with a value above zero."""
    return [F.expr(f"count_if(`{c}` > 0) AS `{c}`") for c in columns]


@dataclass
class Tfidf:
    """Smoothed IDF weights: idf_j = ln((1 + N) / (1 + df_j)) + 1."""

    columns: list[str]
    n_rows: int
    df: list[int]

    @property
    def idf(self) -> list[float]:
        return [math.log((1 + self.n_rows) / (1 + d)) + 1.0 for d in self.df]

    @staticmethod
    def fit(rows: DataFrame, columns: list[str]) -> Tfidf:
        agg = rows.agg(F.count("*").alias("_n"), *_positive_counts(columns)).first()
        return Tfidf(columns, int(agg["_n"]), [int(agg[c] or 0) for c in columns])

    @staticmethod
    def weights_table(rows: DataFrame, columns: list[str]) -> DataFrame:
        """``column, position, n_rows, df, idf`` computed without leaving the cluster."""
        agg = rows.agg(F.count("*").alias("_n"), *_positive_counts(columns))
        per = ", ".join(f"named_struct('column', '{c}', 'position', {i}, 'df', coalesce(`{c}`, 0L))"
                        for i, c in enumerate(columns))
        return (agg.select("_n", F.expr(f"explode(array({per})) AS x"))
                .selectExpr("x.column", "x.position", "_n AS n_rows", "x.df",
                            "ln((1D + _n) / (1D + x.df)) + 1D AS idf"))

    def transform(self, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Unit-length TF-IDF weights; an all-zero row stays all zeros.

        The weights and their norm are staged as separate projections so each
        output column divides by one shared norm column instead of repeating
        the D-term sum.
        """
        keep = keep if keep is not None else [c for c in rows.columns if c not in self.columns]
        weighted = rows.select(*keep, *[expr(f"CAST(`{c}` AS DOUBLE) * {num(v)}", c)
                                        for c, v in zip(self.columns, self.idf)])
        normed = weighted.select(*keep, *self.columns,
                                 expr(f"sqrt({sum_sql([f'`{c}` * `{c}`' for c in self.columns])})", "_norm"))
        return normed.select(*keep, *[expr(f"IF(`_norm` > 0D, `{c}` / `_norm`, 0D)", c) for c in self.columns])


def anscombe(columns: list[str], scale: float = 2.0) -> list[Column]:
    """scale * sqrt(x + 3/8): scale 2 is sqrt(4x + 1.5), scale 1 is sqrt(x + 3/8)."""
    return [F.expr(f"{num(scale)} * sqrt(CAST(`{c}` AS DOUBLE) + 0.375D)") for c in columns]


@dataclass
class Standardizer:
    """Per-column z-score with the sample deviation; a constant column maps to 0."""

    columns: list[str]
    n_rows: int
    mean: list[float]
    std: list[float | None]

    @staticmethod
    def stats(rows: DataFrame, columns: list[str]) -> DataFrame:
        """``column, n_rows, mean, std, constant`` as a table (one aggregate)."""
        agg = rows.agg(F.count("*").alias("_n"), *[F.expr(
            f"named_struct('mean', avg(`{c}`), 'std', stddev_samp(`{c}`), "
            f"'constant', min(`{c}`) = max(`{c}`)) AS `{c}`") for c in columns])
        per = ", ".join(f"named_struct('column', '{c}', 's', `{c}`)" for c in columns)
        return (agg.select("_n", F.expr(f"explode(array({per})) AS x"))
                .selectExpr("x.column", "_n AS n_rows", "x.s.mean AS mean", "x.s.std AS std",
                            "x.s.constant AS constant"))

    @staticmethod
    def fit(rows: DataFrame, columns: list[str]) -> Standardizer:
        agg = rows.agg(F.count("*").alias("_n"),
                       *[F.expr(f"avg(`{c}`) AS m_{i}") for i, c in enumerate(columns)],
                       *[F.expr(f"stddev_samp(`{c}`) AS s_{i}") for i, c in enumerate(columns)]).first()
        return Standardizer(columns, int(agg["_n"]),
                            [float(agg[f"m_{i}"] or 0.0) for i in range(len(columns))],
                            [agg[f"s_{i}"] for i in range(len(columns))])

    def expressions(self) -> list[Column]:
        out = []
        for c, m, s in zip(self.columns, self.mean, self.std):
            if s is None or s == 0 or not math.isfinite(s):
                out.append(F.expr("0D"))
            else:
                out.append(F.expr(f"(CAST(`{c}` AS DOUBLE) - {num(m)}) / {num(s)}"))
        return out

    def transform(self, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep if keep is not None else [c for c in rows.columns if c not in self.columns]
        return rows.select(*keep, *[e.alias(c) for e, c in zip(self.expressions(), self.columns)])


@dataclass
class TazFeatures:
    """TF-IDF, then Anscombe sqrt(4t + 1.5), then a z-score, all fitted on training rows."""

    tfidf: Tfidf
    zscore: Standardizer

    @staticmethod
    def fit(rows: DataFrame, columns: list[str]) -> TazFeatures:
        t = Tfidf.fit(rows, columns)
        a = TazFeatures._anscombe(t.transform(rows), columns)
        return TazFeatures(t, Standardizer.fit(a, columns))

    @staticmethod
    def _anscombe(rows: DataFrame, columns: list[str]) -> DataFrame:
        keep = [c for c in rows.columns if c not in columns]
        return rows.select(*keep, *[e.alias(c) for e, c in zip(anscombe(columns, 2.0), columns)])

    def transform(self, rows: DataFrame) -> DataFrame:
        cols = self.tfidf.columns
        return self.zscore.transform(self._anscombe(self.tfidf.transform(rows), cols))


@dataclass
class Pca:
    """Projection of centred rows on the top-k principal components.

    The covariance and its eigenvectors are computed by MLlib (a distributed
    D x D Gramian, then an eigendecomposition on the driver); each component
    is signed so its largest-magnitude loading is positive.
    """

    columns: list[str]
    mean: list[float]
    components: np.ndarray  # D x k

    @staticmethod
    def fit(rows: DataFrame, columns: list[str], k: int = 10) -> Pca:
        from pyspark.ml.feature import PCA, VectorAssembler
        vec = VectorAssembler(inputCols=columns, outputCol="_v").transform(rows.select(*columns))
        model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vec)
        pc = model.pc.toArray().copy()
        for j in range(pc.shape[1]):
            i = int(np.argmax(np.abs(pc[:, j])))
            if pc[i, j] < 0:
                pc[:, j] = -pc[:, j]
        mean_row = rows.agg(*[F.expr(f"avg(`{c}`) AS `{c}`") for c in columns]).first()
        return Pca(columns, [float(mean_row[c]) for c in columns], pc)

    def expressions(self) -> list[Column]:
        centred = [f"(`{c}` - {num(m)})" for c, m in zip(self.columns, self.mean)]
        return [F.expr(sum_sql([f"{x} * {num(w)}" for x, w in zip(centred, self.components[:, j])]))
                for j in range(self.components.shape[1])]

    def transform(self, rows: DataFrame, keep: list[str], prefix: str = "pc_") -> DataFrame:
        return rows.select(*keep, *[e.alias(f"{prefix}{j}") for j, e in enumerate(self.expressions())])


def as_array(columns: list[str]) -> Column:
    return F.expr(f"array({', '.join(f'CAST(`{c}` AS DOUBLE)' for c in columns)})")
