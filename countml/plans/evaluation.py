"""Jobs that score stored training-row predictions against the true classes.

Each job reads ``train_predictions`` (model outputs on labelled rows),
``train_counts`` (for the truth) and ``submission_template`` (for the class
names and order), keeps each model's current row per id, and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.constants import EPS
from countml.functions.probability import (argmax_first, expr, indicator_sql, normalize_sql,
                                          signed_log_error_sql)
from countml.operators import losses
from countml.operators.prep import current_rows, current_truth_rows, truth, with_split
from countml.sources.tables import load, template_classes


def _scored_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    classes = template_classes(spark, data_dir)
    rows = current_truth_rows(load(spark, data_dir, "train_predictions"),
                              load(spark, data_dir, "train_counts"), classes)
    return rows, classes


def loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss variant and the total signed error per model, in one pass."""
    rows, classes = _scored_rows(spark, data_dir)
    return losses.loss_report(rows, classes, ["model"])


def _one_loss(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    rows, classes = _scored_rows(spark, data_dir)
    return losses.loss_report(rows, classes, ["model"]).select(
        "model", "n_rows", F.col(column).alias("loss"))


def log_loss_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard multiclass log loss per model: -(1/N) sum ln p_true."""
    return _one_loss(spark, data_dir, "multiclass")


def log_loss_cellwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary cross-entropy over all cells per model."""
    return _one_loss(spark, data_dir, "cellwise")


def log_loss_class_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss summed over rows and averaged over classes per model."""
    return _one_loss(spark, data_dir, "class_mean")


def log_loss_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance-weighted log error per model (never positive)."""
    return _one_loss(spark, data_dir, "distance")


def log_loss_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual-weighted log loss per model (either sign)."""
    return _one_loss(spark, data_dir, "residual")


def signed_log_error_rows(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Per (model, id): sign(y - p) ln(1 + clip(|y - p|)) for every class."""
    rows, classes = _scored_rows(spark, data_dir)
    p = normalize_sql(classes, eps)  # already within [eps, 1 - eps]
    y = indicator_sql("label_idx", len(classes))
    return rows.select("model", "id", *[expr(signed_log_error_sql(y[j], p[j], eps), c)
                                        for j, c in enumerate(classes)])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by multiclass log loss, with accuracy; rank 1 is best."""
    rows, classes = _scored_rows(spark, data_dir)
    return losses.leaderboard(rows, classes).select("model", "n_rows", "log_loss", "accuracy", "rank")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per model, true class and predicted class (first argmax of raw scores)."""
    rows, classes = _scored_rows(spark, data_dir)
    return losses.confusion(rows, classes, classes)


def sharpen_sweep_loss(spark: SparkSession, data_dir: str,
                       exponents: tuple[float, ...] = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0)) -> DataFrame:
    """Multiclass log loss per model after sharpening with each exponent."""
    rows, classes = _scored_rows(spark, data_dir)
    return losses.sharpen_sweep(rows, classes, list(exponents))


def class_prior_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of always predicting the labelled class shares, the baseline to beat."""
    classes = template_classes(spark, data_dir)
    return losses.prior_loss(truth(load(spark, data_dir, "train_counts"), classes), classes)


def write_scored_rows(spark: SparkSession, data_dir: str, model: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """One model's training-row predictions with true and predicted class codes.

    ``model`` defaults to the first model name in code-point order. The rows
    are written as a table (``out_path`` or a fresh run folder) and read back.
    """
    from countml.sources.sinks import run_dir, write_table
    classes = template_classes(spark, data_dir)
    preds = load(spark, data_dir, "train_predictions")
    if model is None:
        model = preds.agg(F.min("model")).first()[0]
    rows = current_truth_rows(preds.filter(F.col("model") == model),
                              load(spark, data_dir, "train_counts"), classes)
    names = F.array(*[F.lit(c) for c in classes])
    code = argmax_first(classes)
    scored = rows.select("id", F.col("label").alias("target"), F.col("label_idx").alias("target_i"),
                         code.alias("predicted_i"),
                         F.element_at(names, code + 1).alias("predicted"))
    return write_table(scored, out_path or run_dir(spark, "scored_rows"))


def align_by_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current training-row predictions with their true class attached by id.

    Current rows whose id has no truth are written to ``without_truth``.
    """
    from countml.sources.sinks import run_dir, write_table
    classes = template_classes(spark, data_dir)
    cur = current_rows(load(spark, data_dir, "train_predictions"), classes)
    t = truth(load(spark, data_dir, "train_counts"), classes)
    out = out_dir or run_dir(spark, "align_by_id")
    write_table(cur.join(t, "id", "left_anti").select("model", "id"), f"{out}/without_truth")
    return cur.join(t, "id").select("model", "id", "label", *classes)


def compare_normalizers(spark: SparkSession, data_dir: str,
                        supplied: dict[str, losses.Normalizer] | None = None) -> DataFrame:
    """Losses of each model's raw scores under the built-in normalisers and the supplied ones (softmax)."""
    rows, classes = _scored_rows(spark, data_dir)
    supplied = {"softmax": losses.softmax_sql} if supplied is None else supplied
    return losses.compare_normalizers(rows, classes, losses.NORMALIZERS | supplied)


def holdout_loss_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every loss variant per model, apart for the ids it was fitted on and the ids it held out.

    Scored rows whose (model, id) stands in no split are written to ``without_split``.
    """
    from countml.sources.sinks import run_dir, write_table
    rows, classes = _scored_rows(spark, data_dir)
    out = out_dir or run_dir(spark, "holdout_loss_report")
    rows = write_table(with_split(rows, load(spark, data_dir, "model_splits")), f"{out}/scored")
    write_table(rows.filter("split IS NULL").select("model", "id"), f"{out}/without_split")
    return losses.loss_report(rows.filter("split IS NOT NULL"), classes, ["model", "split"]).select(
        "model", "split", "n_rows", "multiclass", "class_mean", "cellwise", "residual", "distance",
        "signed_error_total")


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model's probabilities come true on ids it held out, per class and tenth of probability.

    A true share below the mean probability of a bin shows a model that is too sure of itself there.
    """
    rows, classes = _scored_rows(spark, data_dir)
    held = with_split(rows, load(spark, data_dir, "model_splits")).filter("split = 'holdout'")
    p = held.select("model", "label", *[expr(t, c) for t, c in zip(normalize_sql(classes, EPS), classes)])
    cells = p.select("model", "label", F.expr(
        f"stack({len(classes)}, {', '.join(f'{c!r}, `{c}`' for c in classes)}) AS (class, p)"))
    # rounded first, so that sums a hair below a tenth don't fall into the bin below it
    tenth = F.least(F.floor(F.round("p", 9) * 10), F.lit(9)).cast("int")
    return cells.groupBy("model", "class", tenth.alias("bin")).agg(
        F.count("*").alias("n_rows"), F.avg("p").alias("mean_p"),
        F.avg((F.col("label") == F.col("class")).cast("double")).alias("true_share"))
