"""Data profiling of any table: column statistics, frequent values, quantiles, correlations.

Columns are profiled together by unpivoting them into ``(column_name, value)`` rows,
so one scan and one shuffle serve every profiled column. Extremes and frequent values
use per-group top-k (a partial limit before the shuffle), never a sort of a whole
column in one task; distinct counts are exact aggregates unless an estimate is asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.series import top_k


def long_values(df: DataFrame, columns) -> DataFrame:
    """One row per input row and profiled column: ``(column_name, value)``, values as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def profile_columns(df: DataFrame, columns) -> DataFrame:
    """Per column: rows, exact distinct values, nulls, two highest and two lowest values, mean length."""
    long = long_values(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"),
        F.avg(F.length("value")).alias("mean_len"))
    values = long.filter(F.col("value").isNotNull()).distinct()
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    high = top_k(values, ["column_name"], [F.col("value").desc()], 2, "r").groupBy("column_name").agg(
        F.max(F.when(F.col("r") == 1, F.col("value"))).alias("high"),
        F.max(F.when(F.col("r") == 2, F.col("value"))).alias("high2"))
    low = top_k(values, ["column_name"], [F.col("value").asc()], 2, "r").groupBy("column_name").agg(
        F.max(F.when(F.col("r") == 1, F.col("value"))).alias("low"),
        F.max(F.when(F.col("r") == 2, F.col("value"))).alias("low2"))
    out = stats.join(counts, "column_name", "left").join(high, "column_name", "left").join(low, "column_name", "left")
    return out.select("column_name", "row_count", F.coalesce("distinct_values", F.lit(0)).cast("bigint")
                      .alias("distinct_values"), "nulls", "high", "high2", "low", "low2", "mean_len")


def frequent_values(df: DataFrame, columns, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null values of each column (ties by value), with counts."""
    counts = (long_values(df, columns).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("cnt")))
    ranked = top_k(counts, ["column_name"], [F.col("cnt").desc(), F.col("value").asc()], n)
    return ranked.select("column_name", "rnk", "value", "cnt")


def quantile_profile(df: DataFrame, column: str, n: int = 20, accuracy: int = 100_000) -> DataFrame:
    """``n`` quantile boundaries of a column with the exact count of values at or below each.

    Boundaries come from a mergeable quantile sketch (rank error at most
    ``count / accuracy``); the counts are exact, from one more scan.
    """
    values = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    probs = [k / n for k in range(1, n + 1)]
    bounds = values.agg(F.percentile_approx("v", probs, accuracy).alias("b")).first()["b"] or []
    if not bounds:
        return values.limit(0).select(F.lit(0).alias("k"), F.col("v").alias("boundary"),
                                      F.lit(0).cast("bigint").alias("at_or_below"))
    counts = values.agg(*[F.count_if(F.col("v") <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(bounds)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("k"), F.lit(b).cast("bigint").alias("boundary"),
                              F.col(f"c{i}").cast("bigint").alias("at_or_below"))
                     for i, b in enumerate(bounds)])
    return counts.select(F.explode(rows).alias("q")).select("q.k", "q.boundary", "q.at_or_below")


def _distinct_with_null(c: str):
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def column_group_profile(df: DataFrame, groups) -> DataFrame:
    """Distinct combinations of each column group against the product of single-column distinct counts.

    A null counts as one value. ``correlated`` marks groups with fewer combinations
    than the product. All counts come from one aggregate.
    """
    singles = sorted({c for g in groups for c in g})
    aggs = [_distinct_with_null(c).alias(f"s_{c}") for c in singles]
    aggs += [F.count_distinct(F.struct(*g)).alias(f"g_{i}") for i, g in enumerate(groups)]
    counts = df.agg(*aggs)
    rows = []
    for i, g in enumerate(groups):
        product = None
        for c in g:
            product = F.col(f"s_{c}").cast("bigint") if product is None else product * F.col(f"s_{c}")
        rows.append(F.struct(F.lit(",".join(g)).alias("group_name"), F.col(f"g_{i}").cast("bigint").alias("combos"),
                             product.alias("product")))
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("correlated", F.col("combos") < F.col("product"))


def adaptive_profile(df: DataFrame, columns, limit: int = 1_000_000, fraction: float = 0.10,
                     seed: int = 42) -> DataFrame:
    """Null share and mean length per column: exact below ``limit`` rows, else from a row sample.

    The row count is always exact; ``sampled`` says which was done.
    """
    n = df.count()
    sampled = n >= limit
    src = df.sample(fraction=fraction, seed=seed) if sampled else df
    long = long_values(src, columns)
    stats = long.groupBy("column_name").agg(
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("null_frac"),
        F.avg(F.length("value")).alias("mean_len"))
    return stats.select("column_name", F.lit(n).cast("bigint").alias("row_count"),
                        F.lit(sampled).alias("sampled"), "null_frac", "mean_len")


def distinct_estimate(df: DataFrame, by, column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per group (HyperLogLog++, mergeable)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("estimate"))


def join_profile(fact: DataFrame, dims, folder: str, groups=()) -> DataFrame:
    """Profile all dimension columns over the rows of a star join, and some groups of columns.

    ``dims`` holds (dimension, fact key, dimension key). Fact rows without a partner in every dimension drop out.
    Returns per column or group (written with commas) the joined rows, nulls, different non-null values and the count
    of the most frequent one. The joined rows themselves are never made: the fact table is reduced to its keys, and to how many rows
    of a dimension each key finds, below ``folder``. From these follows how often a row of a dimension is reached, and only rows of
    dimensions are spread by column.
    """
    lines = fact.select(*[key for _, key, _ in dims])
    for k, (dim, key, dim_key) in enumerate(dims):
        found = dim.groupBy(F.col(dim_key).alias(key)).agg(F.count(F.lit(1)).alias(f"found{k}"))
        lines = lines.join(found, key)
    lines.write.parquet(f"{folder}/lines")
    lines = fact.sparkSession.read.schema(lines.schema).parquet(f"{folder}/lines")

    def times(dims_within) -> Column:
        """Joined rows that a fact row stands for, apart from the choice of rows in the given dimensions."""
        return F.reduce(F.array(F.lit(1).cast("bigint"), *[F.col(f"found{k}") for k in range(len(dims)) if k not in dims_within]),
                        F.lit(1).cast("bigint"), lambda a, b: a * b)

    def value(frame: DataFrame, group) -> Column:
        """A text that stands for the values of a group, or null where all of them are null."""
        kinds = dict(frame.dtypes)
        texts = [(F.col(c) + 0.0 if kinds[c] in ("double", "float") else F.col(c)).cast("string").alias(c) for c in group]
        return F.when(F.coalesce(*texts).isNotNull(), F.to_json(F.struct(*texts)))

    def named(frame: DataFrame, group) -> Column:
        return F.struct(F.lit(",".join(group)).alias("column_name"), value(frame, group).alias("value"))

    parts = []
    for k, (dim, key, dim_key) in enumerate(dims):
        reached = lines.groupBy(F.col(key).alias("reached_key")).agg(F.sum(times([k])).alias("n"))
        rows = dim.join(reached, F.col(dim_key) == F.col("reached_key"))
        parts.append(rows.select("n", F.explode(F.array(*[named(dim, [c]) for c in dim.columns])).alias("p")))
    for group in groups:
        within = [k for k, (dim, _, _) in enumerate(dims) if set(group) & set(dim.columns)]
        rows = lines
        for dim, key, dim_key in (dims[k] for k in within):
            own = dim.select(F.col(dim_key).alias("reached_key"), *[c for c in group if c in dim.columns])
            rows = rows.join(own, F.col(key) == F.col("reached_key")).drop("reached_key")
        combined = rows.groupBy(*group).agg(F.sum(times(within)).alias("n"))
        parts.append(combined.select("n", named(combined, group).alias("p")))

    counts = reduce(DataFrame.union, parts).groupBy("p.column_name", "p.value").agg(F.sum("n").alias("n"))
    known = F.col("value").isNotNull()
    return counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count_if(known).cast("bigint").alias("distinct_values"), F.max(F.when(known, F.col("n"))).cast("bigint").alias("top_count"))
