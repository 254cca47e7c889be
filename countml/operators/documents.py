"""Word-count tables and deterministic prediction sets built from a text corpus.

A corpus with a language column becomes a labelled count table: the
features are the most frequent words, the class is the language. Tokens are
exploded into rows so the work is a sequence of partial aggregates (word
totals, then per-document counts of the kept words); no document's text is
ever gathered anywhere but its own row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countml.sources.sinks import cut_lineage

LANGUAGES = ["de", "en", "es", "fr"]  # class order: codes 0..3


def kept_documents(documents: DataFrame, languages: list[str] = LANGUAGES) -> DataFrame:
    """Documents whose language is one of ``languages`` (exactly), with ``label_idx``."""
    code = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("lang")) - 1
    return (documents.filter(F.col("lang").isin(*languages))
            .select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"),
                    code.cast("int").alias("label_idx")))


def tokens(docs: DataFrame) -> DataFrame:
    """``id, token`` rows: matches of [a-z]+ in the lower-cased text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col("text"), F.lit(""))), F.lit("[a-z]+"), 0)
    return docs.select("id", F.explode(words).alias("token"))


def vocabulary(doc_tokens: DataFrame, size: int = 93) -> DataFrame:
    """The ``size`` most frequent tokens: ``position, token, total`` (ties by token).

    ``doc_tokens`` holds ``id, token, n`` (occurrences of a token in a document).
    """
    totals = doc_tokens.groupBy("token").agg(F.sum("n").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("token")).limit(size)  # a top-k report
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("total"), F.asc("token"))  # over the k kept tokens only
    return top.select((F.row_number().over(w) - 1).cast("int").alias("position"), "token", "total")


def count_table(documents: DataFrame, size: int = 93) -> tuple[DataFrame, DataFrame]:
    """Labelled count table over the top words: ``id, label, label_idx, counts``.

    Returns ``(table, vocabulary)``. Each text is tokenised once into per
    document token counts (a partial aggregate, checkpointed), which serve both
    the vocabulary and the count vectors. Documents without any vocabulary
    word stay as all-zero rows.
    """
    docs = kept_documents(documents)
    doc_tokens = cut_lineage(tokens(docs).groupBy("id", "token").agg(F.count("*").alias("n")))
    vocab = vocabulary(doc_tokens, size)
    vocab_rows = vocab.collect()  # ``size`` rows
    words = [r["token"] for r in vocab_rows]
    listed = ", ".join(f"'{w}'" for w in words)  # tokens are [a-z]+, safe to quote
    hits = (doc_tokens.filter(F.expr(f"token IN ({listed})"))
            .select("id", F.expr(f"CAST(array_position(array({listed}), token) - 1 AS INT) AS pos"),
                    F.col("n").cast("int").alias("n")))
    per_doc = hits.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "n"))).alias("_m"))  # at most ``size`` entries
    counts = F.transform(F.sequence(F.lit(0), F.lit(len(words) - 1)),
                         lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0)))
    table = (docs.select("id", "label", "label_idx").join(per_doc, "id", "left")
             .select("id", "label", "label_idx", counts.alias("counts")))
    return table, vocab


def synthetic_scores(docs: DataFrame, models: int = 3, k: int = 4) -> DataFrame:
    """Three deterministic 'models' scoring every document, no training needed.

    For model m and class code j: score = 1 + ((id (7 + 2m) + j (3 + 4m) + id j) mod 11),
    plus 4 + 3m for the true class; probabilities are scores over their row sum.
    Output: ``model, id, label_idx, p0..p{k-1}``.
    """
    rows = []
    for m in range(models):
        s = [F.lit(1) + F.pmod(F.col("id") * (7 + 2 * m) + F.lit(j * (3 + 4 * m)) + F.col("id") * j, F.lit(11))
             + F.when(F.col("label_idx") == j, F.lit(4 + 3 * m)).otherwise(F.lit(0)) for j in range(k)]
        total = sum(s[1:], s[0])
        rows.append(docs.select(F.lit(m).alias("model"), "id", "label_idx",
                                *[(x.cast("double") / total).alias(f"p{j}") for j, x in enumerate(s)]))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
