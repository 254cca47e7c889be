"""Prepare a text corpus for training: from raw documents to token ids in binary shards.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and works on all that the
step before it kept; its result is written as Parquet and read again for the next one. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.llm.decontamination import contained_items
from countml.llm.language import UNKNOWN, fit, identify
from countml.llm.near_duplicates import near_duplicates
from countml.llm.source_mix import mix_sources
from countml.llm.token_store import token_digests
from countml.sources.sinks import run_dir, write_table
from countml.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in missing languages, and drop documents in which none can be told: null texts and texts
    without a letter."""
    model = fit(docs)
    if model is None:  # no labelled document to learn from
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # whatever the columns are called, they lie within one and cannot clash with the prediction
    found = docs.select(F.struct("*").alias("row"), identify(model, spark, F.col("text"))["lang_pred"].alias("found"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"lang": F.coalesce(F.col("row")["lang"], "found")}
    return found.filter(F.col("found") != UNKNOWN).select(*[x.alias(c) for c, x in columns.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest doc_id."""
    dropped = near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    dropped = write_table(dropped, f"{run_dir(spark, 'near_duplicates')}/dropped")
    # rows that repeat an id and its text are copies as well
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    found = contained_items(docs, load(spark, data_dir, "benchmark")).select("row_key").distinct()
    found = write_table(found, f"{run_dir(spark, 'decontamination')}/dropped")
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["row_key"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that every source comes near its target weight."""
    plain = [c if c in ("doc_id", "source", "text") else f"other_{i}" for i, c in enumerate(docs.columns)]
    mixed = mix_sources(docs.toDF(*plain))
    times = F.when(F.col("mix.size") > 0, F.round(F.col("mix.taken") / F.col("mix.size"))).otherwise(0).cast("int")
    return mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(True), times))).select(plain).toDF(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids and their index; return where each document lies."""
    return token_digests(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; the last stage's result."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
