"""Reading the tables of a classification project.

A project folder holds one Parquet table per name (``train_counts``,
``test_counts``, ``submission_template``, ``predictions``, ...). Readers here
only declare scans; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FEATURE = re.compile(r"^feat_(\d+)$")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a project folder."""
    return spark.read.parquet(table_path(data_dir, name))


def feature_columns(df: DataFrame) -> list[str]:
    """Count columns ``feat_1 .. feat_D`` in numeric order."""
    found = [(int(m.group(1)), c) for c in df.columns if (m := _FEATURE.match(c))]
    return [c for _, c in sorted(found)]


def class_names(template: DataFrame) -> list[str]:
    """The template's class names: its columns after ``id``, in column order."""
    cols = template.columns
    if not cols or cols[0] != "id":
        raise ValueError(f"template must start with an id column, got {cols[:3]}")
    return cols[1:]


def template_classes(spark: SparkSession, data_dir: str) -> list[str]:
    return class_names(load(spark, data_dir, "submission_template"))


def template_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct ids a submission must cover."""
    return load(spark, data_dir, "submission_template").select("id").distinct()


def any_null_sql(cols: list[str]) -> str:
    from countml.functions.probability import balanced
    return balanced(lambda a, b: f"({a} OR {b})", [f"`{c}` IS NULL" for c in cols])


def any_null(cols: list[str]) -> Column:
    """True when any of the columns is null."""
    return F.expr(any_null_sql(cols))


def all_present(cols: list[str]) -> Column:
    return F.expr(f"NOT ({any_null_sql(cols)})")


def counts_schema(n_features: int, labelled: bool) -> T.StructType:
    fields = [T.StructField("id", T.LongType(), False)]
    fields += [T.StructField(f"feat_{i}", T.IntegerType(), True) for i in range(1, n_features + 1)]
    if labelled:
        fields.append(T.StructField("target", T.StringType(), True))
    return T.StructType(fields)


def check_schema(df: DataFrame, expected: T.StructType) -> None:
    """Fail when a source's columns or types differ from the declared schema."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        diff = [w for w in want if w not in got] + [g for g in got if g not in want]
        raise ValueError(f"source schema differs from the declared schema: {diff[:6]}")


def read_counts(spark: SparkSession, data_dir: str, name: str = "train_counts",
                n_features: int = 93) -> tuple[DataFrame, DataFrame]:
    """Read a labelled count table under its declared schema.

    Returns ``(rows, quarantine)``: rows are ``id, features ARRAY<DOUBLE>, label``
    for every input row without a null count (repeats kept); the quarantine
    lists the ids of rows with a missing count.
    """
    df = load(spark, data_dir, name)
    check_schema(df, counts_schema(n_features, labelled=True))
    feats = feature_columns(df)
    rows = (df.filter(~any_null(feats))
            .select("id", feature_array(feats).alias("features"), F.col("target").alias("label")))
    quarantine = (df.filter(any_null(feats))
                  .select("id", F.lit("null_count").alias("reason")))
    return rows, quarantine


def feature_array(feats: list[str]) -> Column:
    return F.expr(f"array({', '.join(f'CAST(`{c}` AS DOUBLE)' for c in feats)})")


def read_template(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Class names and order of the template, plus its distinct ids.

    Returns ``(classes, ids)``: one row per class column with its position,
    the number of distinct template ids and whether names are sorted.
    """
    template = load(spark, data_dir, "submission_template")
    names = class_names(template)
    ids = template.select("id").distinct()
    is_sorted = names == sorted(names)
    classes = (ids.agg(F.count("*").alias("n_ids"))
               .select(F.posexplode(F.array(*[F.lit(c) for c in names])).alias("position", "class"),
                       "n_ids", F.lit(is_sorted).alias("sorted"))
               .withColumn("position", F.col("position").cast("int")))
    return classes, ids


def check_class_columns(df: DataFrame, classes: list[str]) -> None:
    """Reject a prediction source whose class columns differ from the template's."""
    found = [c for c in df.columns if c not in ("model", "id", "written_at")]
    if found != classes:
        raise ValueError(f"class columns {found} differ from the template's {classes}")


def read_predictions(spark: SparkSession, data_dir: str, name: str = "predictions"
                     ) -> tuple[DataFrame, DataFrame]:
    """Read every prediction file into one long table.

    Returns ``(rows, quarantine)``: ``model, id, probs, written_at`` for rows
    with all scores present (repeats kept), and ``model, id, written_at`` of
    rows with a null score.
    """
    classes = template_classes(spark, data_dir)
    df = load(spark, data_dir, name)
    check_class_columns(df, classes)
    rows = (df.filter(~any_null(classes))
            .select("model", "id", F.array(*classes).alias("probs"), "written_at"))
    quarantine = df.filter(any_null(classes)).select("model", "id", "written_at")
    return rows, quarantine
