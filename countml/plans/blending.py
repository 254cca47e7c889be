"""Jobs that blend prediction files, write submissions and compare models.

Model lists default to the three models with the most current ids. Jobs with side outputs
(missing ids, class mass, stray ids) write them as tables next to the main
output in a fresh run folder and return the main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.functions.probability import normalize
from countml.operators import ensemble, exponents
from countml.operators.prep import current_rows, current_truth_rows, truth, with_split
from countml.sources.csv import write_csv
from countml.sources.sinks import overwrite_partitions, run_dir, write_table
from countml.sources.tables import load, template_classes, template_ids


def _current(spark: SparkSession, data_dir: str, table: str = "predictions"):
    classes = template_classes(spark, data_dir)
    return current_rows(load(spark, data_dir, table), classes), classes


def blend_product(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Normalised product of the listed models over ids they all predict."""
    cur, classes = _current(spark, data_dir)
    blended, incomplete = ensemble.blend(cur, classes, models, "product")
    out = run_dir(spark, "blend_product")
    write_table(incomplete, f"{out}/incomplete_ids")
    return blended


def blend_sum(spark: SparkSession, data_dir: str, models: list[str] | None = None,
              mode: str = "mean") -> DataFrame:
    """Cell-by-cell mean (or sum) of the listed models' normalised rows."""
    cur, classes = _current(spark, data_dir)
    blended, _ = ensemble.blend(cur, classes, models, mode)
    return blended


def _blend_loss(spark: SparkSession, data_dir: str, models: list[str] | None, how: str) -> DataFrame:
    cur, classes = _current(spark, data_dir, "train_predictions")
    t = truth(load(spark, data_dir, "train_counts"), classes)
    blended, _ = ensemble.blend(cur.join(t.select("id"), "id", "left_semi"), classes, models, how)
    return ensemble.blend_loss(blended, t, classes)


def blend_product_loss(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Log loss of the normalised-product blend of training-row predictions."""
    return _blend_loss(spark, data_dir, models, "product")


def blend_mean_loss(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Log loss of the mean blend of training-row predictions."""
    return _blend_loss(spark, data_dir, models, "mean")


def _class_mass_row(df: DataFrame, classes: list[str]) -> DataFrame:
    return df.agg(F.count("*").alias("n_ids"), *[F.sum(c).alias(c) for c in classes])


def blend_submission_files(spark: SparkSession, data_dir: str, models: list[str] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Blend prediction files by normalised product and write the submission.

    Writes ``submission`` (template ids every listed model covers),
    ``missing_ids`` (template ids per listed model without a current row) and
    ``class_mass`` (sum of each class column of the blend).
    """
    cur, classes = _current(spark, data_dir)
    ids = template_ids(spark, data_dir)
    cur = cur.join(ids, "id", "left_semi")
    listed, models = ensemble._listed(cur, models)
    blended, _ = ensemble.blend(listed, classes, models, "product")
    out = out_dir or run_dir(spark, "blend_submission")
    sub = write_table(blended, f"{out}/submission")
    have = listed.select("model", "id")
    names = F.array(*[F.lit(m) for m in models])
    wanted = ids.select("id", F.explode(names).alias("model"))  # template ids x listed models
    write_table(wanted.join(have, ["model", "id"], "left_anti"), f"{out}/missing_ids")
    write_table(_class_mass_row(sub, classes), f"{out}/class_mass")
    return sub


def normalize_submission(spark: SparkSession, data_dir: str, model: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """One model's current rows for template ids, normalised, written as a submission.

    Side outputs: ``stray_ids`` (the model's ids not in the template) and
    ``class_mass``. ``model`` defaults to the first name in code-point order.
    """
    classes = template_classes(spark, data_dir)
    preds = load(spark, data_dir, "predictions")
    if model is None:
        model = preds.agg(F.min("model")).first()[0]
    cur = current_rows(preds.filter(F.col("model") == model), classes)
    ids = template_ids(spark, data_dir)
    norm = ensemble.normalized(cur.join(ids, "id", "left_semi"), classes).drop("model")
    out = out_dir or run_dir(spark, "normalize_submission")
    sub = write_table(norm, f"{out}/submission")
    write_table(cur.join(ids, "id", "left_anti").select("id"), f"{out}/stray_ids")
    write_table(_class_mass_row(sub, classes), f"{out}/class_mass")
    return sub


def coloss_matrix(spark: SparkSession, data_dir: str, truth_mode: str = "hard") -> DataFrame:
    """Cellwise loss of every model against every other model taken as truth."""
    classes = template_classes(spark, data_dir)
    return ensemble.coloss(load(spark, data_dir, "predictions"), classes, truth_mode)


def coloss_upper_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss matrix computed for pairs a < b only and mirrored."""
    classes = template_classes(spark, data_dir)
    return ensemble.coloss(load(spark, data_dir, "predictions"), classes, "hard", upper_only=True)


def coloss_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every prediction file and write the model-to-model loss matrix."""
    classes = template_classes(spark, data_dir)
    out = out_dir or run_dir(spark, "coloss_report")
    return write_table(ensemble.coloss(load(spark, data_dir, "predictions"), classes, "hard"),
                       f"{out}/loss_matrix")


def write_predictions(spark: SparkSession, data_dir: str, table: str | None = None,
                      models: list[str] | None = None) -> DataFrame:
    """Write current normalised predictions for template ids, partitioned by model.

    Only the partitions of the models written are replaced, so rewriting one
    model leaves the others in place. ``table`` defaults to a fresh folder.
    """
    cur, classes = _current(spark, data_dir)
    if models is not None:
        cur = cur.filter(F.col("model").isin(*models))
    norm = ensemble.normalized(cur.join(template_ids(spark, data_dir), "id", "left_semi"), classes)
    path = table or f"{run_dir(spark, 'predictions_table')}/table"
    overwrite_partitions(norm, path, ["model"])
    return spark.read.parquet(path).select("model", "id", *classes)


def complete_submission_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blend every model's rows, however partial, into a CSV submission with all template ids.

    An id gets the normalised sum of the normalised rows it has, or equal shares where it has none.
    Writes ``submission`` (CSV with a header), ``missing_ids`` and ``class_mass``.
    """
    cur, classes = _current(spark, data_dir)
    summed = ensemble.normalized(cur, classes).groupBy("id").agg(*[F.sum(c).alias(c) for c in classes])
    blended = summed.select("id", *[c.alias(n) for c, n in zip(normalize(classes), classes)])
    return _complete(spark, data_dir, blended, classes, out_dir or run_dir(spark, "complete_submission"))


def _complete(spark: SparkSession, data_dir: str, blended: DataFrame, classes: list[str], out: str) -> DataFrame:
    rows = write_table(template_ids(spark, data_dir).join(
        blended.withColumn("_known", F.lit(True)), "id", "left"), f"{out}/blend")
    write_table(rows.filter("_known IS NULL").select("id"), f"{out}/missing_ids")
    write_csv(rows.select("id", *[F.coalesce(c, F.lit(1.0 / len(classes))).alias(c) for c in classes]),
              f"{out}/submission")
    schema = ", ".join(["id LONG", *(f"`{c}` DOUBLE" for c in classes)])
    submission = spark.read.schema(schema).csv(f"{out}/submission", header=True, enforceSchema=False)
    write_table(_class_mass_row(submission, classes), f"{out}/class_mass")
    return submission


def _search(spark: SparkSession, data_dir: str, models: list[str] | None, path: str):
    """``(models, ids, exponents, loss, plain loss)`` over the ids that all the models held out."""
    classes = template_classes(spark, data_dir)
    rows = current_truth_rows(load(spark, data_dir, "train_predictions"), load(spark, data_dir, "train_counts"), classes)
    splits = load(spark, data_dir, "model_splits")
    if models is None:  # a held-out row counts whether or not its id has a truth
        cur, _ = _current(spark, data_dir, "train_predictions")
        models = ensemble.model_names(with_split(cur.select("id", "model"), splits).filter("split = 'holdout'"))
    models = sorted(set(models))
    if not models:
        return [], 0, None, None, None
    held = write_table(with_split(rows, splits).filter("split = 'holdout'"), f"{path}/held_out")
    inputs = exponents.blend_inputs(held, classes, models, f"{path}/inputs")
    return models, *exponents.best_exponents(inputs, len(models), len(classes))


def _exponent_rows(spark: SparkSession, found: tuple) -> DataFrame:
    models, n, best, loss, plain = found
    return spark.createDataFrame(
        [(m, None if best is None else float(best[i]), n, loss, plain) for i, m in enumerate(models)],
        "model STRING, exponent DOUBLE, n_rows LONG, log_loss DOUBLE, plain_loss DOUBLE")


def blend_exponent_search(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Each model's exponent in the product blend that loses least on ids all the models held out.

    ``models`` defaults to all that held out any id. Without a common id, exponents and losses are null.
    """
    return _exponent_rows(spark, _search(spark, data_dir, models, run_dir(spark, "blend_exponent_search")))


def tuned_blend_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blend the test predictions with exponents chosen on held-out training ids, for every template id.

    An id is blended from the models that predict it, and gets equal shares where none does. Without a
    common held-out id, all exponents are 1. Writes ``exponents`` and the CSV ``submission``.
    """
    out = out_dir or run_dir(spark, "tuned_blend")
    found = _search(spark, data_dir, None, out)
    write_table(_exponent_rows(spark, found), f"{out}/exponents")
    models, _, best, _, _ = found
    cur, classes = _current(spark, data_dir)
    if not models:
        return _complete(spark, data_dir, cur.select("id", *classes).limit(0), classes, out)
    powers = {m: 1.0 if best is None else float(best[i]) for i, m in enumerate(models)}
    blended = exponents.weighted_product(ensemble.normalized(cur, classes), classes, powers, ["id"])
    return _complete(spark, data_dir, blended, classes, out)
