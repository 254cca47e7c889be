"""Mix sources to target weights with Sainte-Lague apportionment.

Every source gets a target number of words: its weight's share of the mix, at most ``MOST`` times
its own size, with the excess shared out again by weight. The mix is cut into blocks of equal
length, and blocks go to sources by highest quotients target / (2k - 1), shard after shard, which
gives whole quotas for every shard of the mix. Each source's documents stand in a seeded order, which
makes a line of blocks, and every shard takes as many blocks as its quota says from where the last
shard stopped, from the start again where a source is used twice. So documents are taken whole but for
those at the ends of quotas.

A null source is a source of its own, last in order. A null text has no words, and a document
without words is taken 0 times. Rows may repeat. Only functions of Spark SQL are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countml.sources.sinks import run_dir, write_table
from countml.sources.tables import load

WEIGHTS = (3, 1, 2)  # of the sources in code-point order, repeating
SHARE = 1.5  # words of the mix for each word of the sources
MOST = 2  # times that a document may be used
BLOCK_WORDS = 16
SHARDS = 16
CHUNK_ROWS = 5_000  # documents of a source that are put in order together, on average
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``: one row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(x) for x in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = totals.withColumn("weight", w).withColumn("limit", F.col("source_size") * MOST / F.col("weight"))
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    # if this source and all after it share what the ones before it leave: words for each unit of weight
    level = ((F.sum("source_size").over(Window.partitionBy()) * share
              - F.coalesce(F.sum(F.col("source_size") * MOST).over(
                  by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    levels = weighed.withColumn("level", level).withColumn("place", F.row_number().over(by_limit))
    fits = F.when(F.col("level") <= F.col("limit"), F.struct("place", "level"))
    return levels.withColumn("level", F.min(fits).over(Window.partitionBy())["level"]).select(
        "source", "source_size", F.least(F.col("source_size") * float(MOST), F.coalesce(
            F.col("level") * F.col("weight"), F.col("source_size") * float(MOST))).alias("target"))


def shard_quotas(targets: DataFrame, shards: int = SHARDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``source, shard, blocks``: whole blocks for every source and shard by highest quotients.

    The apportionment of more seats never takes a seat away, so a shard's quota is the difference
    between the seats up to its end and those up to its start.
    """
    whole = Window.partitionBy("shard")
    seats = targets.select(
        "source", "target", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard")).withColumns(
        {"votes": F.sum("target").over(whole), "n": F.count("*").over(whole)})
    seats = seats.withColumn("seats", F.round(F.round(F.col("votes") / block_words) * F.col("shard") / shards))
    # a divisor a little too large gives no source too many; the few seats left go by quotient
    base = F.when(F.col("seats") > F.col("n") / 2, F.floor(
        F.col("target") / F.col("votes") * (F.col("seats") - F.col("n") / 2) + 0.5)).otherwise(0).cast("long")
    seats = seats.withColumn("base", F.coalesce(base, F.lit(0)))
    seats = seats.withColumn("left", F.col("seats") - F.sum("base").over(whole))
    extra = F.coalesce(F.ceil(F.col("target") * F.col("n") / F.col("votes")), F.lit(0)).cast("long") + 1
    asked = seats.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), extra)))
    quotient = F.col("target") / (2 * (F.col("base") + F.col("k")) - 1)
    best = Window.partitionBy("shard").orderBy(quotient.desc(), F.col("source").asc_nulls_last())
    won = asked.withColumn("won", (F.row_number().over(best) <= F.col("left")) & (F.col("target") > 0))
    upto = won.groupBy("source", "shard").agg((F.first("base") + F.count_if("won")).alias("upto"))
    own = Window.partitionBy("source").orderBy("shard")
    return upto.select("source", "shard", (F.col("upto") - F.lag("upto", 1, 0).over(own)).alias("blocks"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                seed: int = 17) -> DataFrame:
    """All columns of ``documents`` and a struct ``mix`` with ``size, source_size, target, taken, shards``.

    Sizes and ``taken`` count words; ``taken`` counts a word as often as the mix uses it. ``shards`` lists
    the shards that take words of the document, with their number.
    """
    names = documents.columns
    rows = documents.toDF(*[f"_{i}" for i in range(len(names))])
    col = {n: F.col(f"_{i}") for i, n in reversed(list(enumerate(names)))}
    spark = documents.sparkSession
    path = run_dir(spark, "source_mix")
    chunks = max(1, documents.count() // CHUNK_ROWS)
    rows = rows.withColumns({
        "source": col["source"], "size": F.coalesce(F.regexp_count(col["text"], F.lit(_WORD)), F.lit(0)).cast("long"),
        "draw": F.xxhash64(F.lit(seed), col["doc_id"])})
    rows = rows.withColumn("chunk", F.pmod("draw", F.lit(chunks)))
    sums = write_table(rows.groupBy("source", "chunk").agg(F.sum("size").alias("words")), f"{path}/chunks")
    targets = write_table(source_targets(
        sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share), f"{path}/targets")
    quotas = write_table(shard_quotas(targets), f"{path}/quotas")
    # each shard takes the blocks of its quota that follow the last shard's on the line of the source
    ends = quotas.withColumn("upto", F.sum("blocks").over(Window.partitionBy("source").orderBy("shard")))
    draws = write_table(ends.groupBy(F.col("source").alias("drawn")).agg(F.collect_list(F.struct(
        "shard", ((F.col("upto") - F.col("blocks")) * BLOCK_WORDS).alias("from"),
        (F.col("upto") * BLOCK_WORDS).alias("upto"))).alias("draws")), f"{path}/draws")  # a row per source
    line = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "chunk", F.coalesce(F.sum("words").over(line), F.lit(0)).alias("start"))
    plan = starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").alias("of"), F.col("chunk").alias("part"), "start", "source_size", "target")
    plan = write_table(plan, f"{path}/plan")
    before = Window.partitionBy("source", "chunk").orderBy("draw", "_0", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(
        plan, F.expr("source <=> of AND chunk = part")).join(draws, F.expr("source <=> drawn")).withColumn(
        "place", F.col("start") + F.col("before"))
    # the line is read again from its start where a source is used twice, but never a third time
    words = " + ".join(f"greatest(0, least(place + size, d.upto - {k} * source_size)"
                       f" - greatest(place, d.from - {k} * source_size))" for k in range(MOST))
    shards = F.expr(f"filter(transform(draws, d -> struct(d.shard AS shard, {words} AS words)), s -> s.words > 0)")
    return placed.withColumn("shards", F.array_sort(shards)).select(
        *[F.col(f"_{i}").alias(n) for i, n in enumerate(names)],
        F.struct("size", "source_size", "target", F.expr(
            "aggregate(shards, 0L, (sum, s) -> sum + s.words)").alias("taken"), "shards").alias("mix"))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document of the default mix."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
