"""Data-quality jobs: audits, quarantines, duplicate reports and keyed merges.

Raw tables arrive dirty (repeated rows, re-runs, null cells, misspelt labels,
stray ids). These jobs say which rows a training, scoring or blending job can
use, and why the others cannot, without altering any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countml.functions.probability import balanced, row_sum
from countml.operators.prep import by_id
from countml.sources import tables
from countml.sources.sinks import run_dir, write_table
from countml.sources.tables import any_null, feature_columns, load, template_classes, template_ids


def prediction_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows, ids, template coverage, strays, repeats, re-runs, nulls, improper rows.

    Two grouped passes over one id-partitioned scan: per (model, id) facts,
    then per model totals. The template ids are joined on id with the same
    partitioning.
    """
    classes = template_classes(spark, data_dir)
    preds = load(spark, data_dir, "predictions")
    ids = template_ids(spark, data_dir).withColumn("_in_template", F.lit(True))
    null = any_null(classes)
    bad_value = F.lit(False)
    for c in classes:
        bad_value = bad_value | (F.col(c) < 0) | (F.col(c) > 1)
    improper = (~null) & (bad_value | (F.abs(row_sum(classes) - 1.0) > 1e-6))
    full_row = F.struct("written_at", *classes)
    per_id = (by_id(preds)
              .groupBy("model", "id")
              .agg(F.count("*").alias("rows"),
                   F.count_distinct(full_row).alias("distinct_rows"),
                   F.sum(null.cast("int")).alias("nulls"),
                   F.sum(improper.cast("int")).alias("improper"),
                   F.max((~null).cast("int")).alias("usable"),
                   F.min("written_at").alias("first"), F.max("written_at").alias("last")))
    flagged = per_id.join(ids, "id", "left")
    in_t = F.coalesce(F.col("_in_template"), F.lit(False))
    per_model = flagged.groupBy("model").agg(
        F.sum("rows").alias("n_rows"),
        F.count("*").alias("n_ids"),
        F.sum((in_t & (F.col("usable") == 1)).cast("long")).alias("n_covered"),
        F.sum((~in_t).cast("long")).alias("n_stray"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("n_repeated"),
        F.sum((F.col("distinct_rows") >= 2).cast("long")).alias("n_rerun"),
        F.sum("nulls").cast("long").alias("n_null"),
        F.sum("improper").cast("long").alias("n_improper"),
        F.min("first").alias("first_written"), F.max("last").alias("last_written"))
    n_template = ids.count()  # one number
    return per_model.select(
        "model", "n_rows", "n_ids", "n_covered",
        (F.lit(n_template) - F.col("n_covered")).alias("n_missing"),
        "n_stray", "n_repeated", "n_rerun", "n_null", "n_improper",
        "first_written", "last_written")


def quarantine_count_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rows a job cannot use, one row per (source, id, reason).

    Reasons: null_count, negative_count, unknown_label (train), and
    conflicting_label (train; the id carries two or more distinct targets).
    The quarantine and the remaining rows are written as tables.
    """
    classes = template_classes(spark, data_dir)
    parts = []
    clean = {}
    for source in ("train_counts", "test_counts"):
        df = load(spark, data_dir, source)
        feats = feature_columns(df)
        neg = F.expr(balanced(lambda a, b: f"({a} OR {b})", [f"`{c}` < 0" for c in feats]))
        labelled = "target" in df.columns
        target = F.col("target") if labelled else F.lit(None).cast("string")
        unknown = target.isNotNull() & ~target.isin(*classes)
        flags = by_id(df).select(
            "id", any_null(feats).alias("null_count"), neg.alias("negative_count"),
            unknown.alias("unknown_label"), target.alias("_t"))
        per_id = flags.groupBy("id").agg(
            F.count("*").alias("_rows"),
            F.sum(F.col("null_count").cast("long")).alias("null_count"),
            F.sum(F.col("negative_count").cast("long")).alias("negative_count"),
            F.sum(F.col("unknown_label").cast("long")).alias("unknown_label"),
            F.count_distinct("_t").alias("_labels"))
        reasons = F.array(
            F.struct(F.lit("null_count").alias("reason"), F.col("null_count").alias("n_rows")),
            F.struct(F.lit("negative_count").alias("reason"), F.col("negative_count").alias("n_rows")),
            F.struct(F.lit("unknown_label").alias("reason"), F.col("unknown_label").alias("n_rows")),
            F.struct(F.lit("conflicting_label").alias("reason"),
                     F.when(F.col("_labels") >= 2, F.col("_rows")).otherwise(F.lit(0)).alias("n_rows")))
        q = (per_id.select("id", F.explode(reasons).alias("x"))
             .filter(F.col("x.n_rows") > 0)
             .select(F.lit(source).alias("source"), "id", "x.reason", F.col("x.n_rows").cast("long").alias("n_rows")))
        parts.append(q)
        bad_row = any_null(feats) | neg | unknown
        conflicting = per_id.filter(F.col("_labels") >= 2).select("id")
        clean[source] = df.filter(~bad_row).join(conflicting, "id", "left_anti")
    quarantine = parts[0].unionByName(parts[1])
    out = out_dir or run_dir(spark, "quarantine_counts")
    for source, rows in clean.items():
        write_table(rows, f"{out}/clean_{source}")
    return write_table(quarantine, f"{out}/quarantine")


def quarantine_prediction_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prediction rows that cannot be scored or blended, with the reason.

    Reasons: null_score, stray_id (not a template id), negative_score,
    zero_row (all scores 0). A row with several faults is listed under each.
    """
    classes = template_classes(spark, data_dir)
    preds = load(spark, data_dir, "predictions")
    ids = template_ids(spark, data_dir).withColumn("_t", F.lit(True))
    neg = F.lit(False)
    zero = F.lit(True)
    for c in classes:
        neg = neg | (F.col(c) < 0)
        zero = zero & (F.col(c) == 0)
    flagged = preds.join(ids, "id", "left").select(
        "model", "id", "written_at",
        F.array_compact(F.array(
            F.when(any_null(classes), F.lit("null_score")),
            F.when(F.col("_t").isNull(), F.lit("stray_id")),
            F.when(F.coalesce(neg, F.lit(False)), F.lit("negative_score")),
            F.when(F.coalesce(zero, F.lit(False)), F.lit("zero_row")))).alias("reasons"))
    q = (flagged.filter(F.size("reasons") > 0)
         .select("model", "id", "written_at", F.explode("reasons").alias("reason"))
         .groupBy("model", "id", "written_at", "reason").agg(F.count("*").alias("n_rows")))
    out = out_dir or run_dir(spark, "quarantine_predictions")
    return write_table(q, f"{out}/quarantine")


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring in two or more rows of a count table, exact repeats vs conflicts."""
    parts = []
    for source in ("train_counts", "test_counts"):
        df = load(spark, data_dir, source)
        cols = [c for c in df.columns if c != "id"]
        full = F.struct(*cols)  # nulls compare equal inside a struct
        per_id = (df.groupBy("id")
                  .agg(F.count("*").alias("n_rows"),
                       F.count_distinct(full).alias("_d"))
                  .filter(F.col("n_rows") >= 2))
        parts.append(per_id.select(F.lit(source).alias("source"), "id", "n_rows",
                                   F.col("_d").alias("n_distinct"),
                                   (F.col("_d") > 1).alias("conflicting")))
    return parts[0].unionByName(parts[1])


def upsert_latest_predictions(spark: SparkSession, data_dir: str, table: str | None = None,
                              batches: int = 1) -> DataFrame:
    """Merge prediction rows into a table keyed by (model, id).

    A later written row replaces an earlier one; ties go to the larger
    Class_1, then Class_2 and so on. Merging is a keyed max, so merging the
    same rows again, or in any batch order, gives the same table. The input
    is merged in ``batches`` slices (by a hash of the row) to exercise that.
    Rows with a null score are written to a quarantine and never merged.
    """
    from countml.operators.keyed import KeyedLatestTable
    classes = template_classes(spark, data_dir)
    preds = load(spark, data_dir, "predictions")
    root = table or run_dir(spark, "latest_predictions")
    write_table(preds.filter(any_null(classes)), f"{root}_quarantine")
    store = KeyedLatestTable(spark, root, classes)
    usable = preds.filter(~any_null(classes))
    for b in range(batches):
        part = usable.filter(F.pmod(F.xxhash64(*usable.columns), F.lit(batches)) == b) if batches > 1 else usable
        store.merge(part)
    return store.read()


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled count table under its declared schema; null-count rows quarantined."""
    rows, quarantine = tables.read_counts(spark, data_dir)
    write_table(quarantine, f"{run_dir(spark, 'read_counts')}/quarantine")
    return rows


def read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class names and order of the template; the distinct ids are written as a table."""
    classes, ids = tables.read_template(spark, data_dir)
    write_table(ids, f"{run_dir(spark, 'read_template')}/ids")
    return classes


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prediction files as one long table; null-score rows quarantined."""
    rows, quarantine = tables.read_predictions(spark, data_dir)
    write_table(quarantine, f"{run_dir(spark, 'read_predictions')}/quarantine")
    return rows


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test count rows as ``id, features``; null-count rows reported."""
    df = load(spark, data_dir, "test_counts")
    feats = feature_columns(df)
    rows = (df.select("id", *feats).filter(~any_null(feats)).dropDuplicates()
            .select("id", tables.feature_array(feats).alias("features")))
    write_table(df.filter(any_null(feats)).select("id"), f"{run_dir(spark, 'assemble_features')}/null_rows")
    return rows


def count_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the labelled and the unlabelled rows differ in each count column.

    Gives the IDF weight that either table alone would yield, and the largest distance between the two
    cumulative distributions (Kolmogorov-Smirnov). Distinct rows count once, nulls not at all. Rows are
    reduced to counts of each distinct value before any column is put in order.
    """
    tables = [load(spark, data_dir, name) for name in ("train_counts", "test_counts")]
    features = feature_columns(tables[0])
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in features)
    one_each = f"stack({len(features)}, {pairs}) AS (feature, value)"
    rows = [t.select("id", *features).dropDuplicates().select(F.expr(one_each), F.lit(i).alias("table"))
            for i, t in enumerate(tables)]
    known = F.col("value").isNotNull()
    listed = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"),
                                   F.lit(None).cast("double").alias("value"), F.lit(0).alias("table"))
    counts = rows[0].unionByName(rows[1]).unionByName(listed).groupBy("feature", "value").agg(
        *[F.count_if(known & (F.col("table") == i)).alias(f"n{i}") for i in (0, 1)])
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = counts.withColumns({f"all{i}": F.sum(f"n{i}").over(whole) for i in (0, 1)}).withColumns(
        {f"share{i}": F.try_divide(F.sum(f"n{i}").over(upto), F.col(f"all{i}")) for i in (0, 1)})
    found = shares.groupBy("feature").agg(
        *[F.first(f"all{i}").alias(f"all{i}") for i in (0, 1)],
        *[F.coalesce(F.sum(F.when(F.col("value") > 0, F.col(f"n{i}"))), F.lit(0)).alias(f"df{i}") for i in (0, 1)],
        F.max(F.abs(F.col("share0") - F.col("share1"))).alias("ks"))
    idf = [(F.ln((1 + F.col(f"all{i}")) / (1 + F.col(f"df{i}"))) + 1).alias(n)
           for i, n in enumerate(["idf_train", "idf_test"])]
    return found.select("feature", F.col("all0").alias("n_train"), F.col("all1").alias("n_test"), *idf, "ks")
