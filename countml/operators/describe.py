"""Column summaries with exact or approximate quartiles.

Exact quartiles are selected by counting, so that no group is sorted or gathered:

1. one aggregate gives every group's moments and a grid of 1,001 approximate quantiles, from
   Spark's mergeable sketch; two points of the grid enclose the values of each wanted rank;
2. the next pass counts what lies below these bounds, and each distinct value between them. Only
   counts are shuffled, for about four thousandths of the values;
3. where so many values would still lie between two bounds, further grids narrow them first.

Approximate quartiles come from the same sketch, without a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countml.sources.sinks import run_dir, write_table

QUARTILES = (0.25, 0.5, 0.75)
GRID = 1000  # cells of the grid of quantiles
ACCURACY = 10 * GRID  # the sketch errs by a tenth of a cell at most
MOST_BETWEEN = 1_000_000  # distinct values between two bounds that one task puts in order


def long_form(df: DataFrame, columns: list[str], name: str = "column") -> DataFrame:
    """Unpivot ``columns`` into ``(name, value)`` rows, dropping nulls."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return (df.select(F.expr(f"stack({len(columns)}, {pairs}) AS (`{name}`, value)"))
            .filter("value IS NOT NULL"))


def _grid(value: Column) -> Column:
    return F.percentile_approx(value, [i / GRID for i in range(GRID + 1)], ACCURACY)


def _bounds(rank: Column, count: Column) -> list[Column]:
    """Points of ``_grid`` over ``count`` values that enclose those at the whole ranks around ``rank``."""
    low = F.greatest(F.floor(rank * GRID / count) - 1, F.lit(0))
    high = F.least(F.ceil((F.ceil(rank) + 1) * GRID / count) + 1, F.lit(GRID))
    return [F.get("_grid", low.cast("int")).alias("_low"), F.get("_grid", high.cast("int")).alias("_high")]


def exact_quantiles(values: DataFrame, group_cols: list[str], fractions: tuple[float, ...] = QUARTILES,
                    also: tuple[Column, ...] = (), most_between: int = MOST_BETWEEN) -> DataFrame:
    """Exact quantiles by linear interpolation at position f * (count - 1).

    ``values`` has ``group_cols``, none of them null, and a non-null double ``value``. Output: one row per
    group with ``q0, q1, ...`` in the order of ``fractions``, then the aggregates ``also``.
    """
    path = run_dir(values.sparkSession, "quantiles")
    first = write_table(values.groupBy(*group_cols).agg(
        F.count("value").alias("_count"), _grid(F.col("value")).alias("_grid"), *also), f"{path}/groups")
    wanted = first.select(*group_cols, "_count", "_grid", F.posexplode(
        F.array(*[F.lit(float(f)) for f in fractions])).alias("_q", "_f")).withColumn(
        "_rank", F.col("_f") * (F.col("_count") - 1))
    # written, so that Spark knows the size of what it joins with all values
    wanted = write_table(wanted.select(*group_cols, "_q", "_rank", *_bounds(F.col("_rank"), F.col("_count"))),
                         f"{path}/bounds_0")
    between = 4 * (first.agg(F.max("_count")).first()[0] or 0) / GRID
    inside = F.when(F.col("value") >= F.col("_low"), F.col("value"))
    step = 0
    while between > most_between:
        step += 1
        part = values.join(wanted, group_cols).filter("value <= _high").groupBy(*group_cols, "_q", "_rank").agg(
            F.count_if(F.col("value") < F.col("_low")).alias("_below"), F.count(inside).alias("_count"),
            _grid(inside).alias("_grid"))
        wanted = write_table(part.select(*group_cols, "_q", "_rank", *_bounds(
            F.col("_rank") - F.col("_below"), F.col("_count"))), f"{path}/bounds_{step}")
        between *= 4 / GRID
    counted = values.join(wanted, group_cols).filter("value <= _high").groupBy(
        *group_cols, "_q", "_rank", inside.alias("value")).agg(F.count("*").alias("_n"))
    upto = Window.partitionBy(*group_cols, "_q").orderBy(F.col("value").asc_nulls_first())
    hit = counted.withColumn("_end", F.sum("_n").over(upto)).filter(
        (F.col("_end") > F.floor("_rank")) & (F.col("_end") - F.col("_n") <= F.ceil("_rank")))
    found = []
    for i in range(len(fractions)):
        own = F.col("_q") == i
        low, high = F.min(F.when(own, F.col("value"))), F.max(F.when(own, F.col("value")))
        rank = F.max(F.when(own, F.col("_rank")))
        found.append((low + (rank - F.floor(rank)) * (high - low)).alias(f"q{i}"))
    return hit.groupBy(*group_cols).agg(*found).join(first.drop("_count", "_grid"), group_cols)


def describe(values: DataFrame, group_cols: list[str], exact: bool = True,
             accuracy: int = 10000) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max of ``value`` per group."""
    moments = (F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
               F.min("value").alias("min"), F.max("value").alias("max"))
    if exact:
        out = exact_quantiles(values, group_cols, also=moments)
        quartiles = [F.col(f"q{i}") for i in range(3)]
    else:
        out = values.groupBy(*group_cols).agg(
            F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"), *moments)
        quartiles = [F.col("_q")[i] for i in range(3)]
    return out.select(*group_cols, "count", "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", *[x.alias(n) for x, n in zip(quartiles, ["q25", "q50", "q75"])], "max")
