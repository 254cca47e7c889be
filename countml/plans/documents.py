"""Jobs over a text corpus: word-count tables, a deterministic prediction set,
and the language classifier that runs the whole chain end to end.

The corpus is the ``documents`` table (``doc_id, text, lang, ...``). Word
counts turn it into the same kind of count table the classifiers consume, so
the full workflow (count table, holdout, TF-IDF, softmax, loss report) can be
run on any corpus with a language column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.constants import EPS
from countml.functions.probability import clip
from countml.operators import losses
from countml.operators.documents import LANGUAGES, count_table, kept_documents, synthetic_scores
from countml.operators.featurize import Tfidf
from countml.operators.models import Softmax
from countml.sources.sinks import cut_lineage, run_dir, write_table
from countml.sources.tables import load


def count_table_from_documents(spark: SparkSession, data_dir: str, size: int = 93,
                               out_dir: str | None = None) -> DataFrame:
    """Labelled word-count rows over the top ``size`` words; the vocabulary is written too."""
    table, vocab = count_table(load(spark, data_dir, "documents"), size)
    out = out_dir or run_dir(spark, "count_table_from_documents")
    write_table(vocab, f"{out}/vocabulary")
    return table


def synthetic_prediction_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three deterministic models' probability rows for every kept document."""
    docs = kept_documents(load(spark, data_dir, "documents"))
    s = synthetic_scores(docs, 3, len(LANGUAGES))
    return s.select("model", "id", "label_idx",
                    *[F.col(f"p{j}").alias(lang) for j, lang in enumerate(LANGUAGES)])


def synthetic_set_losses(spark: SparkSession, data_dir: str, eps: float = EPS) -> DataFrame:
    """Multiclass log loss of the three deterministic models and of their product and mean blends."""
    docs = kept_documents(load(spark, data_dir, "documents"))
    k = len(LANGUAGES)
    s = synthetic_scores(docs, 3, k)
    p = [f"p{j}" for j in range(k)]
    models = s.select(F.col("model").cast("string").alias("model"), "id", "label_idx", *p)
    per_id = s.groupBy("id", "label_idx").agg(
        *[F.sum(F.log(F.col(c))).alias(f"l{c}") for c in p], *[F.avg(c).alias(f"m{c}") for c in p])
    prod = [F.exp(F.col(f"l{c}")) for c in p]
    total = sum(prod[1:], prod[0])
    product = per_id.select(F.lit("product").alias("model"), "id", "label_idx",
                            *[(x / total).alias(c) for x, c in zip(prod, p)])
    mean = per_id.select(F.lit("mean").alias("model"), "id", "label_idx",
                         *[F.col(f"m{c}").alias(c) for c in p])
    rows = models.unionByName(product).unionByName(mean)
    return losses.multiclass_loss(rows, p, ["model"], normalized=True, eps=eps)


def _split_report(rows: DataFrame, prob_cols: list[str], eps: float = EPS) -> DataFrame:
    rep = losses.loss_report(rows, prob_cols, ["split"], normalized=True, eps=eps)
    return rep.select("split", "n_rows",
                      F.col("multiclass").alias("log_loss_multiclass"),
                      F.col("cellwise").alias("log_loss_cellwise"),
                      F.col("class_mean").alias("log_loss_class_mean"),
                      F.col("residual").alias("log_loss_residual"),
                      F.col("distance").alias("log_loss_distance"),
                      "signed_error_total")


def language_slice(spark: SparkSession, data_dir: str, size: int = 93) -> DataFrame:
    """Word counts -> holdout split -> TF-IDF -> softmax classifier -> loss report per split.

    Holdout rows are those with ``doc_id % 4 == 0``. TF-IDF and the classifier
    are fitted on the training rows only.
    """
    table, _ = count_table(load(spark, data_dir, "documents"), size)
    feats = [f"w_{j}" for j in range(size)]
    wide = table.select("id", "label_idx", *[F.col("counts")[j].alias(c) for j, c in enumerate(feats)],
                        F.when(F.col("id") % 4 == 0, F.lit("holdout")).otherwise(F.lit("train")).alias("split"))
    wide = cut_lineage(wide)
    train = wide.filter(F.col("split") == "train")
    tfidf = Tfidf.fit(train, feats)
    model = Softmax.fit(tfidf.transform(train), feats)
    prob = [f"p_{lang}" for lang in LANGUAGES]
    scored = model.predict(tfidf.transform(wide), prob, ["split", "label_idx"])
    clipped = scored.select("split", "label_idx", *[clip(c, EPS, 1 - EPS).alias(c) for c in prob])
    return _split_report(clipped, prob)

