"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["train_counts", "test_counts", "submission_template", "predictions", "train_predictions",
          "network_weights", "recipes", "documents", "model_splits"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, places: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v) + 0.0, places) + 0.0
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, places) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str], places: int = 6) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=repr)


def diff(spark_df, duck: pd.DataFrame, places: int = 6, limit: int = 5) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    cols = list(spark_df.columns)
    if [c.lower() for c in cols] != [c.lower() for c in duck.columns]:
        return [f"columns differ: {cols} vs {list(duck.columns)}"]
    duck = duck.set_axis(cols, axis=1)
    got = rows(spark_df.toPandas(), cols, places)
    want = rows(duck, cols, places)
    if got == want:
        return []
    problems = [f"{len(got)} rows vs {len(want)} expected"]
    gs, ws = set(got), set(want)
    problems += [f"unexpected {r}" for r in list(gs - ws)[:limit]]
    problems += [f"missing {r}" for r in list(ws - gs)[:limit]]
    return problems
