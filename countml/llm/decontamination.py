"""Find test items inside training documents: MinHash containment search with exact confirmation.

An item is the set of its distinct five-word shingles (all its words as one shingle when it has
fewer). Items are partitioned by set size, and each keeps a bottom-m MinHash sketch: its m smallest
shingle hashes, with m above the number of shingles that a document may lack. So a document that
holds at least the asked share of an item holds some hash of its sketch, however long the document
is, and every document is probed with all its shingles. What the sketches find is then confirmed on
the texts of the shingles. Where there are items of fewer than five words, documents are probed with runs
of as many words as well.

Words are runs of letters and digits in lower case. Items and documents without words match
nothing; a null id is kept as null. Rows may repeat. Only functions of Spark SQL are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.sources.sinks import run_dir, write_table
from countml.sources.tables import load

WIDTH = 5
CONTAINED = 0.75  # least share of an item's shingles


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: str, make, shorter: list[int] | None = None) -> Column:
    """``make`` of every five words in a row; of all words where there are fewer; none without words.

    ``shorter`` adds runs of fewer words, by their lengths.
    """
    def runs(width: int) -> Column:
        last = F.greatest(F.size(words) - width + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: make(F.slice(F.col(words), i, width)))

    out = F.when(F.size(words) > 0, runs(WIDTH)).otherwise(F.array())
    for width in shorter or []:
        out = F.when(F.size(words) > width, F.concat(out, runs(width))).otherwise(out)
    return out


def item_sketches(items: DataFrame, id_col: str, text_col: str, contained: float = CONTAINED) -> DataFrame:
    """``item_id, shingles, n, sketch`` of every item with words."""
    sets = (items.select(F.col(id_col).alias("item_id"), _words(F.col(text_col)).alias("words"))
            .select("item_id", F.array_distinct(_shingles("words", lambda s: F.array_join(s, " "))).alias("shingles"))
            .withColumn("n", F.size("shingles")).filter("n > 0"))
    partition = F.pow(F.lit(2), F.ceil(F.log2("n"))).cast("int")  # the largest set size of the item's partition
    length = F.floor(partition * (1 - contained)).cast("int") + 1
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    return sets.withColumn("sketch", F.slice(hashes, F.lit(1), length))


def contained_items(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """``row_key, doc_id, item_id, n_shingles, n_found, containment`` for every document and item it contains.

    ``row_key`` is a hash of the document's id and text.
    """
    path = run_dir(documents.sparkSession, "decontamination")
    sketches = write_table(item_sketches(items, item_id, item_text, contained), f"{path}/items")
    # an item of few words is a single shingle of all of them; there are four such lengths at most
    shorter = [r[0] for r in sketches.filter("n = 1").select(F.size(F.split(F.get("shingles", F.lit(0)), " ")).alias("k"))
               .filter(F.col("k") < WIDTH).distinct().collect()]
    probes = write_table(sketches.select(F.explode("sketch").alias("hash"), F.xxhash64("item_id", "shingles").alias("item")),
                         f"{path}/probes")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"),
                            F.xxhash64(doc_id, doc_text).alias("row_key"))
    hashed = (rows.select("row_key", _words(F.col("text")).alias("words"))
              .select("row_key", F.explode(_shingles("words", lambda s: F.xxhash64(F.array_join(s, " ")), shorter)).alias("hash")))
    # Spark broadcasts the probes when their file is small and sorts both sides otherwise
    found = write_table(hashed.join(probes, "hash").select("row_key", "item").distinct(), f"{path}/candidates")
    full = sketches.select(F.xxhash64("item_id", "shingles").alias("item"), "item_id", "shingles", "n")
    texts = (rows.join(found.select("row_key").distinct(), "row_key").dropDuplicates(["row_key"])
             .select("row_key", "doc_id", _words(F.col("text")).alias("words"))
             .select("row_key", "doc_id", _shingles("words", lambda s: F.array_join(s, " "), shorter).alias("own")))
    shared = F.size(F.array_intersect("shingles", "own"))
    return (texts.join(found, "row_key").join(full, "item")
            .select("row_key", "doc_id", "item_id", F.col("n").alias("n_shingles"), shared.alias("n_found"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .filter(F.col("containment") >= contained))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found, containment``: benchmark items that documents contain."""
    return contained_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")).drop("row_key")
