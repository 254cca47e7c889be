"""How quality filters overlap, and what every order of applying them removes.

Each document gets a mask of the filters it fails. Counts per part of the corpus and mask are all
that is needed from then on: at most 32 cells a part for five filters, however many documents there
are. A walk through all sets of filters in Gray-code order switches one filter at a time. Every cell
counts how many of the filters switched on it fails, so it leaves or joins the survivors when that
count leaves or reaches zero. The survivors of each set are kept, and a step of any order is the
difference of two of them.

The filters of ``quality_failures`` judge whole texts; a null text is empty. A repeated text fails
``E`` unless its row has the smallest id with that text. A row without an id never fails ``E``, and
rows that repeat an id together with its text are all judged alike. Documents without a label count,
but as neither good nor toxic; an id with several labels has the larger ones.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.sources.sinks import run_dir, ship_package, write_table
from countml.sources.tables import load

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"

STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_STEPS = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in STEP_COLUMNS)}"


def quality_failures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     part_col: str = "lang") -> DataFrame:
    """``doc_id, part, mask`` for every row; bit i of ``mask`` is set where filter i of ``ABCDE`` fails.

    A: too few words. B: too few of them distinct. C: too many capitals. D: a symbol of markup or code.
    E: a copy of a document with a smaller id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        text.alias("text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    fails = (F.size("words") < LEAST_WORDS,
             100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * F.size("words"),
             100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length("text"),
             F.col("text").rlike(SYMBOLS))
    mask = sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))
    rows = write_table(rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask")),
                       f"{run_dir(documents.sparkSession, 'quality_failures')}/rows")
    # joining on the id as well spreads the copies of a frequent text over all tasks
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("mask") + copy.cast("int") * (1 << 4)).alias("mask"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells`` (one row of counts per mask) under every set of filters."""
    states = np.zeros_like(cells)
    left = states[0] = cells.sum(axis=0)
    active_failures = np.zeros(len(cells), dtype=np.int64)
    masks, active = np.arange(len(cells)), 0
    for step in range(1, len(cells)):
        bit = step & -step  # the filter that the Gray code switches in this step
        active ^= bit
        fails = (masks & bit) > 0
        if active & bit:
            left = left - cells[fails & (active_failures == 0)].sum(axis=0)
            active_failures[fails] += 1
        else:
            active_failures[fails] -= 1
            left = left + cells[fails & (active_failures == 0)].sum(axis=0)
        states[active] = left
    return states


def order_steps(cells: np.ndarray, names: str) -> pd.DataFrame:
    """Every step of every order of the filters, from ``documents, good, toxic`` per mask."""
    states = survivors(cells)
    masks = np.arange(len(cells))
    failing = [cells[(masks >> i & 1) > 0, 0].sum() for i in range(len(names))]
    rows, credit = [], np.zeros(len(names), dtype=np.int64)
    for order in permutations(range(len(names))):
        active = 0
        for step, i in enumerate(order, start=1):
            lost = states[active] - states[active | 1 << i]
            active |= 1 << i
            credit[i] += lost[0]
            rows.append(("".join(names[j] for j in order), step, states[active][0], lost[0], failing[i] - lost[0],
                         cells[1 << i][0], lost[1], lost[2], i))
    out = pd.DataFrame(rows, columns=["filter_order", "step", *STEP_COLUMNS])
    out["shapley"] = credit[out["shapley"]]  # the filter's number until now
    return out


def audit(failures: DataFrame, labels: DataFrame, names: str = FILTERS) -> DataFrame:
    """What each step of each order removes, per part.

    ``failures`` has ``doc_id, part, mask``; ``labels`` has ``doc_id, quality, toxic``. Columns:
    ``part, filter_order, step`` and, in documents of the part, ``kept`` after the step, ``removed`` by it,
    ``redundant`` (its filter would have removed them, had they still been there), ``unique_fails`` (no
    other filter removes them), ``good_lost`` and ``toxic_lost`` (removed with that label) and ``shapley``
    (removed by this filter, summed over all orders).
    """
    ship_package(failures.sparkSession)
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    cells = failures.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("toxic") == 1).alias("toxic"))

    def steps(own: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), 3), dtype=np.int64)
        table[own["mask"]] = own[["n", "good", "toxic"]]
        out = order_steps(table, names)
        out.insert(0, "part", own["part"].iloc[0])
        return out

    return cells.groupBy("part").applyInPandas(steps, _STEPS)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five quality filters over the documents table, per language."""
    failures = quality_failures(load(spark, data_dir, "documents"))
    return audit(failures, load(spark, data_dir, "labels"))
