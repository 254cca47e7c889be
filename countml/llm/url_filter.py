"""URL filters: gradient-boosted trees over lexical features, under a list of host rules.

A rule such as ``example.com/en/`` fits its host and all subdomains where the path starts with the
rule's path; the longest rule that fits decides. The URLs that rules decide are the labelled
examples from which the trees learn to judge all others, by length, depth, digit ratio, entropy,
parameter counts and how often URLs of the same suffix are blocked.

A null URL, or one without ``://``, has an empty host and path. With no example of one of the two
verdicts, the other one holds for all. Only functions of Spark SQL and Spark's own trees are used.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countml.llm.language import even_share
from countml.sources.sinks import run_dir, write_table
from countml.sources.tables import load

RULES = {  # host and path: verdict
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
MAX_EXAMPLES = 20_000  # labelled URLs that the trees are fitted on

_FEATURES = ["url_length", "host_length", "path_length", "labels", "depth", "digits", "hyphens", "entropy",
             "parameters", "suffix_blocked", "suffix_seen"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path up to ``?``, ``#`` or the end."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _features() -> dict[str, Column]:
    url = F.coalesce("_url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.when(
        c != "", (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size).otherwise(1.0))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "labels": F.size(F.split("host", r"\.")), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / size, "hyphens": F.regexp_count("host", F.lit("-")),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
    }


def judge_urls(urls: DataFrame, id_col: str, url_col: str, rules: dict[str, str] | None = None,
               max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``urls``."""
    rules = RULES if rules is None else rules
    path_to = run_dir(urls.sparkSession, "url_filter")
    rows = urls.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
    host, path = host_and_path(F.col("_url"))
    rows = rows.withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, v in rules.items() if v == "block"])
    rows = rows.withColumn("label", F.when(F.col("rule").isNotNull(), blocked.cast("double"))).withColumns(_features())
    suffixes = write_table(
        rows.groupBy("suffix").agg(F.sum("label").alias("bad"), F.count("label").alias("known"), F.count("*").alias("n"))
        .select(F.col("suffix").alias("of"), "bad", "known",
                ((F.coalesce("bad", F.lit(0.0)) + 1) / (F.col("known") + 2)).alias("suffix_blocked"),
                F.log2(F.col("n") + 1).alias("suffix_seen")), f"{path_to}/suffixes")
    bad, known = suffixes.agg(F.coalesce(F.sum("bad"), F.lit(0.0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    scored = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        rows.join(suffixes, rows["suffix"] == suffixes["of"]))
    if 0 < bad < known:
        most = even_share([int(bad), int(known - bad)], max_examples)  # so that a rare verdict is not lost
        share = F.lit(most) / F.when(F.col("label") == 1, bad).otherwise(known - bad)
        picked = F.pmod(F.xxhash64("_id", "_url"), F.lit(1 << 20)) < F.ceil(share * (1 << 20))
        examples = write_table(scored.filter(F.col("label").isNotNull() & picked).select("features", "label"),
                               f"{path_to}/examples")
        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=11)
        if examples.select("label").distinct().count() == 2:
            scored = trees.fit(examples).transform(scored)
    if "prediction" not in scored.columns:
        scored = scored.withColumn("prediction", F.lit(1.0 if bad and bad == known else 0.0))
    judged = F.coalesce("label", "prediction")
    return scored.select(F.col("_id").alias(id_col), "host", "path", "rule",
                         F.when(judged == 1, "block").otherwise("allow").alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page."""
    return judge_urls(load(spark, data_dir, "pages"), "page_id", "url")
