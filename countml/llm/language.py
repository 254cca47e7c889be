"""Language identification, words first: a known word scores by how often each language uses
it, an unseen word by its longest known character n-grams.

The model is learned from labelled texts. Words are runs of letters in lower
case. ``fit`` counts words per language with Spark, derives n-gram counts from
the word counts, and keeps those of both that have the largest share in any
language, so the model has a fixed bound and rare languages keep their words.
What a language was never seen to use counts as ``PRIOR`` occurrences, over a
vocabulary shared by all, so few texts give a language no advantage. Scores of unseen words back off at every letter from four characters to
one. Ties go to the first language in alphabetical order. A null text, or one
without a letter, is ``und`` with score 0, and so is every text when no
labelled text was given.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.llm.shingles import slices
from countml.sources.sinks import run_dir, ship_package, write_table
from countml.sources.tables import load

LONGEST = 4  # characters of the longest n-gram
UNKNOWN = "und"
PRIOR = 0.5  # occurrences that every word and n-gram has in every language beforehand


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words as 16-bit characters, each between two zeros, and where each word starts."""
    joined = "\0" + "\0".join(words) + "\0"
    chars = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    return chars, np.flatnonzero(chars == 0)


def _grams(chars: np.ndarray, n: int) -> np.ndarray:
    """The n-gram that starts at each character, packed into 64 bits (n is told apart by a leading one)."""
    padded = np.concatenate([chars, np.zeros(n, dtype=np.uint64)])
    out = np.full(len(chars), 1 if n < 4 else 0, dtype=np.uint64)
    for j in range(n):
        out = (out << np.uint64(16)) | padded[j:j + len(chars)]
    return out


def _logs(counts: np.ndarray, totals: np.ndarray, distinct: int) -> np.ndarray:
    """Smoothed log frequencies per language, of some out of ``distinct`` words or n-grams."""
    return np.log((counts + PRIOR) / (totals + PRIOR * distinct))


class LanguageModel:
    """Log frequencies per language of frequent words and n-grams."""

    def __init__(self, languages: list[str], words: pd.DataFrame, totals: list[int], distinct: int,
                 max_grams: int) -> None:
        """``words``: the counts of the kept words, one column per language, indexed by word.

        ``totals`` has the number of all words per language, kept or not, and ``distinct`` how many
        different ones there are.
        """
        self.languages = languages
        counts = words[languages].to_numpy(dtype=np.float64)
        self.words = pa.array(words.index, pa.string())
        self.word_scores = _logs(counts, np.array(totals, dtype=np.float64), distinct)
        self.grams = []
        chars, zeros = _codes(list(words.index))
        owner = np.repeat(np.arange(len(zeros) - 1), np.diff(zeros)) if len(zeros) > 1 else np.zeros(0, np.int64)
        for n in range(1, LONGEST + 1):
            codes, place = np.unique(_grams(chars, n)[:len(owner)], return_inverse=True)
            sums = np.stack([np.bincount(place, counts[owner, i], len(codes)) for i in range(len(languages))], 1)
            total = sums.sum(axis=0)
            top = np.sort(np.argsort(-(sums / np.maximum(total, 1.0)).max(axis=1), kind="stable")[:max_grams])
            self.grams.append((codes[top], _logs(sums[top], total, len(codes))))

    def unseen(self, words: list[str]) -> np.ndarray:
        """Scores of words outside the model: the mean over their letters of the longest known n-gram."""
        chars, zeros = _codes(words)
        score = np.full((len(chars), len(self.languages)), np.nan)
        for n in range(LONGEST, 0, -1):
            open_ = np.flatnonzero(np.isnan(score[:, 0]))
            codes, logs = self.grams[n - 1]
            wanted = _grams(chars, n)[open_]
            at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            known = codes[at] == wanted
            score[open_[known]] = logs[at[known]]
        score = np.nan_to_num(score)
        return np.add.reduceat(score, zeros[:-1], axis=0) / np.diff(zeros)[:, None]

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The language and the posterior probability of every text."""
        words = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())), r"[^\p{L}]+")
        flat = pc.list_flatten(words).dictionary_encode()
        owner = pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
        known = pc.index_in(flat.dictionary.cast(pa.string()), self.words)
        is_known = known.is_valid().to_numpy(zero_copy_only=False)
        scores = np.zeros((len(flat.dictionary), len(self.languages)))
        scores[is_known] = self.word_scores[known.drop_null().to_numpy()]
        new = flat.dictionary.filter(pa.array(~is_known)).to_pylist()
        if new:
            scores[~is_known] = self.unseen(new)
        empty = pc.equal(flat.dictionary, "").to_numpy(zero_copy_only=False)
        scores[empty] = 0
        codes = flat.indices.to_numpy()
        sums = np.stack([np.bincount(owner, scores[codes, i], len(texts))
                         for i in range(len(self.languages))], axis=1)
        lettered = np.bincount(owner, ~empty[codes], len(texts)) > 0
        best = sums.argmax(axis=1)
        share = 1.0 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array(self.languages, dtype=object)[best]
        return (pa.array(np.where(lettered, names, UNKNOWN), pa.string()), pa.array(np.where(lettered, share, 0.0)))


def even_share(sizes: list[int], most: int) -> float:
    """The bound per group that leaves about ``most`` rows of all groups; small groups stay whole."""
    left = float(most)
    for i, size in enumerate(sorted(sizes)):
        share = left / (len(sizes) - i)
        if size > share:
            return share
        left -= size
    return float(most)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_documents: int = 20_000,
        max_words: int = 50_000, max_grams: int = 50_000) -> LanguageModel | None:
    """Learn a model from labelled texts, or None when there are none.

    At most about ``max_documents`` texts are read, chosen by a hash of the text. Languages share
    them evenly: one with fewer texts than its share is read whole, and none is left out.
    ``max_words`` words and ``max_grams`` n-grams of each length are kept.
    """
    folder = run_dir(labelled.sparkSession, "language")
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(text_col), F.lit(1 << 40)) / (1 << 40)).alias("place"))
    # texts without a letter teach nothing and must not stand for their language
    rows = rows.filter(F.col("text").rlike(r"\p{L}"))
    sizes = write_table(rows.groupBy("lang").agg(F.count("*").alias("size"), F.min("place").alias("first")),
                        f"{folder}/languages")
    share = even_share([r[0] for r in sizes.select("size").collect()], max_documents)
    sample = rows.join(F.broadcast(sizes), "lang").filter(
        F.col("place") <= F.greatest(F.col("first"), F.lit(share) / F.col("size")))
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    counts = (sample.select("lang", F.explode(words).alias("word")).filter("word <> ''")
              .groupBy("word", "lang").agg(F.count("*").alias("n")))
    counts = write_table(counts, f"{folder}/words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    by_language = dict(sorted(totals.collect()))
    if not by_language:
        return None
    languages = list(by_language)
    top = (counts.join(F.broadcast(totals), "lang").groupBy("word").agg(F.max(F.col("n") / F.col("total")).alias("share"))
           .orderBy(F.desc("share"), "word").limit(max_words))
    table = counts.join(F.broadcast(top), "word").select("word", "lang", "n").toPandas()  # at most max_words words
    wide = table.pivot(index="word", columns="lang", values="n").reindex(columns=languages).fillna(0.0)
    distinct = counts.select("word").distinct().count()
    return LanguageModel(languages, wide.sort_index(), list(by_language.values()), distinct, max_grams)


def identify(model: LanguageModel | None, spark: SparkSession, text: Column) -> Column:
    """A column with the fields ``lang_pred`` and ``score`` for a text column."""
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(texts.slice(*part)) for part in slices(texts)]
        kinds = (pa.string(), pa.float64())
        return pa.StructArray.from_arrays(
            [pa.concat_arrays([p[i] for p in parts]) if parts else pa.array([], kinds[i]) for i in range(2)],
            names=["lang_pred", "score"])

    return predict.asNondeterministic()(text)  # else a filter on the prediction would make it twice


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    A third of the documents, chosen by a checksum of the id, is held out: the model never sees
    their labels, so the share of right predictions among them is an honest accuracy.
    """
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(model, spark, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")
