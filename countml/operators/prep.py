"""Cleaning the raw tables into the rows that training, scoring and blending use.

Three shapes recur in every job:

* clean count rows - distinct ``(id, counts)`` rows with no null count;
* truth - the class of each labelled id, when all its labels agree and name a
  template class exactly;
* current prediction rows - per ``(model, id)`` the latest written row, later
  re-runs replacing earlier ones.

Jobs join these on ``id``. Each helper hash-partitions by ``id`` once, so the
dedup aggregate, the truth aggregate and the joins that follow share one
shuffle of each input instead of re-shuffling per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countml.sources.tables import any_null, feature_columns


def by_id(df: DataFrame) -> DataFrame:
    """Hash-partition rows by id; later aggregates and joins on id reuse it."""
    return df.repartition("id")


def clean_count_rows(counts: DataFrame) -> DataFrame:
    """Distinct ``(id, feat_1..feat_D)`` rows with no null count, partitioned by id."""
    feats = feature_columns(counts)
    return (by_id(counts.select("id", *feats))
            .filter(~any_null(feats))
            .dropDuplicates())


def null_count_rows(counts: DataFrame) -> DataFrame:
    """Rows with a missing count: ``id`` and the number of such rows."""
    feats = feature_columns(counts)
    return counts.filter(any_null(feats)).groupBy("id").agg(F.count("*").alias("n_rows"))


def truth(train: DataFrame, classes: list[str]) -> DataFrame:
    """``id, label, label_idx`` for ids whose non-null targets are one template class.

    Targets compare exactly (case, spaces, Unicode). Ids with only null
    targets, conflicting targets or an unknown name are left out.
    """
    # Code each target by its template position (0 = not a template name) so the
    # per-id check is an integer min/max, which runs as a hash aggregate.
    names = F.array(*[F.lit(c) for c in classes])
    code = F.array_position(names, F.col("target")).cast("int")
    agg = (by_id(train.select("id", "target"))
           .filter(F.col("target").isNotNull())
           .groupBy("id")
           .agg(F.min(code).alias("lo"), F.max(code).alias("hi")))
    return (agg.filter((F.col("lo") == F.col("hi")) & (F.col("lo") > 0))
            .select("id", F.element_at(names, F.col("lo")).alias("label"),
                    (F.col("lo") - 1).alias("label_idx")))


def rejected_labels(train: DataFrame, classes: list[str]) -> DataFrame:
    """Ids whose non-null targets are not all one template class: ``id, labels``."""
    agg = (by_id(train.select("id", "target"))
           .filter(F.col("target").isNotNull())
           .groupBy("id")
           .agg(F.array_sort(F.collect_set("target")).alias("labels")))
    ok = (F.size("labels") == 1) & F.element_at("labels", 1).isin(*classes)
    return agg.filter(~ok)


def labelled_rows(train: DataFrame, classes: list[str]) -> DataFrame:
    """Clean distinct count rows of truth ids, with ``label`` and ``label_idx``."""
    return clean_count_rows(train).join(truth(train, classes), "id")


def latest_key(classes: list[str]) -> Column:
    """Ordering of rows within one (model, id): later written_at, then larger scores."""
    return F.struct(F.col("written_at"), *[F.col(c) for c in classes])


def current_rows(preds: DataFrame, classes: list[str]) -> DataFrame:
    """Per ``(model, id)`` the latest row without a null score.

    Ties on ``written_at`` go to the larger Class_1, then Class_2 and so on,
    which is exactly the ordering of the struct ``(written_at, Class_1, ...)``,
    so one ``max`` aggregate picks the row. Output is partitioned by id.
    """
    latest = (by_id(preds.select("model", "id", "written_at", *classes))
              .filter(~any_null(classes))
              .groupBy("id", "model")
              .agg(F.max(latest_key(classes)).alias("r")))
    return latest.select("model", "id", *[F.col(f"r.{c}").alias(c) for c in classes],
                         F.col("r.written_at").alias("written_at"))


def current_truth_rows(preds: DataFrame, train: DataFrame, classes: list[str]) -> DataFrame:
    """Current prediction rows of truth ids, with ``label`` and ``label_idx``."""
    return current_rows(preds, classes).join(truth(train, classes), "id")


def with_split(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """``rows`` with a column ``split``: what each (model, id) was to its model's fit.

    'train' where any split row says so, else 'holdout' where one does, else null.
    """
    known = (by_id(splits.select("model", "id", F.col("split").alias("s"))).filter(F.col("s").isin("train", "holdout"))
             .groupBy("id", "model").agg(F.max("s").alias("split")))  # 'train' is the larger word
    return rows.join(known, ["id", "model"], "left")
