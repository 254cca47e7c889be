"""Training and submission jobs for the MLlib classifiers.

Every job fits its features on the clean, labelled training rows only and
reuses the fitted transform unchanged on the test rows. Predictions are made
per distinct clean test row; a submission averages an id's rows (an id with
two different count rows gets the mean of both predictions) and keeps the
template ids, while the plain model jobs keep only ids with exactly one
distinct clean row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.functions.probability import normalize
from countml.operators import losses
from countml.operators.featurize import Pca, Tfidf
from countml.operators.models import Forest, KernelSvm, Softmax
from countml.operators.prep import clean_count_rows, labelled_rows
from countml.operators.stages import softmax_pipeline
from countml.sources.sinks import cut_lineage, run_dir, write_table
from countml.sources.tables import feature_columns, load, template_classes, template_ids
from countml.streaming.jobs import ClassifierStream, table_stream


class Inputs:
    """Clean labelled training rows, clean test rows, feature and class names."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.classes = template_classes(spark, data_dir)
        train = load(spark, data_dir, "train_counts")
        self.features = feature_columns(train)
        self.train = cut_lineage(labelled_rows(train, self.classes))
        self.clean = clean_count_rows(train)  # labelled or not: feature statistics are fitted on these
        self.test = clean_count_rows(load(spark, data_dir, "test_counts"))


def single_row_ids(test: DataFrame) -> DataFrame:
    """Ids with exactly one distinct clean count row."""
    return test.groupBy("id").agg(F.count("*").alias("_n")).filter(F.col("_n") == 1).select("id")


def per_single_id(pred: DataFrame, test: DataFrame) -> DataFrame:
    return pred.join(single_row_ids(test), "id", "left_semi")


def per_template_id(spark: SparkSession, data_dir: str, pred: DataFrame, classes: list[str]) -> DataFrame:
    """Mean prediction per id over its distinct clean rows, renormalised, for template ids."""
    avg = pred.groupBy("id").agg(*[F.avg(c).alias(c) for c in classes])
    norm = avg.select("id", *[p.alias(c) for p, c in zip(normalize(classes), classes)])
    return norm.join(template_ids(spark, data_dir), "id", "left_semi")


def _report_training_loss(inp: Inputs, model, transform, out: str) -> None:
    scored = model.predict(transform(inp.train), inp.classes, ["id", "label_idx"])
    report = losses.loss_report(scored.withColumn("split", F.lit("train")), inp.classes,
                                ["split"], normalized=True)
    write_table(report, f"{out}/training_loss")


def _tfidf(inp: Inputs):
    t = Tfidf.fit(inp.clean, inp.features)
    return lambda df: t.transform(df)


# -- forests ----------------------------------------------------------------


def _forest(spark, data_dir, n_trees: int, use_pca: bool):
    inp = Inputs(spark, data_dir)
    tf = _tfidf(inp)
    if use_pca:
        p = Pca.fit(tf(inp.train), inp.features, 10)
        names = [f"pc_{j}" for j in range(10)]

        def transform(df):
            keep = [c for c in df.columns if c not in inp.features]
            return p.transform(tf(df), keep)
    else:
        names = inp.features
        transform = tf
    model = Forest.fit(transform(inp.train), names, n_trees=n_trees)
    return inp, model, transform


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """300-tree forest on TF-IDF; probabilities for test ids with one clean row."""
    inp, model, transform = _forest(spark, data_dir, 300, False)
    return per_single_id(model.predict(transform(inp.test), inp.classes, ["id"]), inp.test)


def forest_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """300-tree forest on TF-IDF, training loss reported, submission written."""
    inp, model, transform = _forest(spark, data_dir, 300, False)
    out = out_dir or run_dir(spark, "forest_submission")
    _report_training_loss(inp, model, transform, out)
    pred = model.predict(transform(inp.test), inp.classes, ["id"])
    return write_table(per_template_id(spark, data_dir, pred, inp.classes), f"{out}/submission")


def pca_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-tree forest on 10 principal components of TF-IDF."""
    inp, model, transform = _forest(spark, data_dir, 200, True)
    return per_single_id(model.predict(transform(inp.test), inp.classes, ["id"]), inp.test)


def pca_forest_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """PCA forest with training loss reported and submission written."""
    inp, model, transform = _forest(spark, data_dir, 200, True)
    out = out_dir or run_dir(spark, "pca_forest_submission")
    _report_training_loss(inp, model, transform, out)
    pred = model.predict(transform(inp.test), inp.classes, ["id"])
    return write_table(per_template_id(spark, data_dir, pred, inp.classes), f"{out}/submission")


# -- kernel SVM -------------------------------------------------------------


def _svm(spark, data_dir, features: str, gamma: float | None):
    inp = Inputs(spark, data_dir)
    if features == "tfidf":
        transform = _tfidf(inp)
    elif features == "raw":
        def transform(df):
            return df
    else:
        raise ValueError(f"unknown features {features!r}; use 'raw' or 'tfidf'")
    model = KernelSvm.fit(transform(inp.train), inp.features, c=10.0, gamma=gamma)
    return inp, model, transform


def kernel_svm(spark: SparkSession, data_dir: str, features: str = "raw",
               gamma: float | None = None) -> DataFrame:
    """Approximate RBF SVM with calibrated probabilities, on raw counts or TF-IDF."""
    inp, model, transform = _svm(spark, data_dir, features, gamma)
    return per_single_id(model.predict(transform(inp.test), inp.classes, ["id"]), inp.test)


def _svm_submission(spark, data_dir, features, job, out_dir):
    inp, model, transform = _svm(spark, data_dir, features, None)
    out = out_dir or run_dir(spark, job)
    pred = model.predict(transform(inp.test), inp.classes, ["id"])
    return write_table(per_template_id(spark, data_dir, pred, inp.classes), f"{out}/submission")


def svm_count_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate RBF SVM on raw counts; submission written."""
    return _svm_submission(spark, data_dir, "raw", "svm_count_submission", out_dir)


def svm_tfidf_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate RBF SVM on TF-IDF fitted on training rows; submission written."""
    return _svm_submission(spark, data_dir, "tfidf", "svm_tfidf_submission", out_dir)


# -- softmax ----------------------------------------------------------------


def softmax_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial softmax on TF-IDF; probabilities for test ids with one clean row."""
    inp = Inputs(spark, data_dir)
    tf = _tfidf(inp)
    model = Softmax.fit(tf(inp.train), inp.features)
    return per_single_id(model.predict(tf(inp.test), inp.classes, ["id"]), inp.test)


def softmax_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Softmax on TF-IDF with labels validated and training losses reported; submission written."""
    from countml.plans.labels import validate_labels
    inp = Inputs(spark, data_dir)
    out = out_dir or run_dir(spark, "softmax_submission")
    write_table(validate_labels(spark, data_dir), f"{out}/label_check")
    tf = _tfidf(inp)
    model = Softmax.fit(tf(inp.train), inp.features)
    _report_training_loss(inp, model, tf, out)
    pred = model.predict(tf(inp.test), inp.classes, ["id"])
    return write_table(per_template_id(spark, data_dir, pred, inp.classes), f"{out}/submission")


# -- saved classifiers --------------------------------------------------------


def save_classifier(spark: SparkSession, data_dir: str, path: str) -> PipelineModel | None:
    """Fit a softmax classifier with its whole feature chain and save both at ``path``, a new folder.

    Returns the fitted pipeline, or None without saving anything if no labelled row is usable.
    """
    inp = Inputs(spark, data_dir)
    if inp.train.isEmpty():
        return None
    model = softmax_pipeline(inp.features, inp.classes).fit(inp.train)
    model.save(path)
    return model


def reuse_saved_classifier(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Fit and save a classifier, load it in a session of its own, and score test rows as they arrive.

    Class probabilities of test ids with exactly one distinct clean count row.
    """
    out = run_dir(spark, "reuse_saved_classifier")
    if save_classifier(spark, data_dir, f"{out}/model") is None:
        classes = template_classes(spark, data_dir)
        return spark.createDataFrame([], "id long, " + ", ".join(f"`{c}` double" for c in classes))
    later = spark.newSession()
    features = feature_columns(load(later, data_dir, "test_counts"))
    scores = ClassifierStream(later, f"{out}/stream", PipelineModel.load(f"{out}/model"), features)
    scores.run(table_stream(later, data_dir, "test_counts", files_per_batch))
    return write_table(scores.result(), f"{out}/scores")
