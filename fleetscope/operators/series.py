"""Snapshot series: de-duplication, ordering and interval deltas.

A series is the sequence of snapshots of one entity (for example one statement on
one member of one host), ordered by collection time. All series operators shuffle
once, by the series key: the de-duplication that precedes them runs on the same
hash partitioning, because the series key is a subset of the row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.deltas import restart_delta

#: Row keys under which the tables promise that equal keys mean identical rows.
#: Tables without such a promise are de-duplicated on all columns.
ROW_KEYS = {
    "stmt_snapshots": ["hostname", "member", "ts", "executable_id"],
    "db_snapshots": ["hostname", "member", "ts"],
    "bufferpool_snapshots": ["hostname", "member", "ts", "bp_name"],
}

#: Entity key of each snapshot family, within ``hostname`` and ``member``.
SERIES_KEYS = {
    "stmt_snapshots": ["hostname", "member", "executable_id"],
    "table_snapshots": ["hostname", "member", "tabschema", "tabname", "data_partition_id"],
    "db_snapshots": ["hostname", "member"],
    "bufferpool_snapshots": ["hostname", "member", "bp_name"],
}


def _projected(df: DataFrame, family: str | None, columns):
    """Project to ``columns`` and say which columns identify a row afterwards."""
    columns = list(columns or df.columns)
    key = ROW_KEYS.get(family or "")
    if key and all(k in columns for k in key):
        return df.select(*columns), list(key), False
    if set(columns) == set(df.columns):
        return df.select(*columns), None, False
    # The hashes skip nulls, so where nulls stand is hashed too.
    everything = [*df.columns, F.array(*[F.col(c).isNull() for c in df.columns])]
    fp = F.struct(F.xxhash64(*everything).alias("a"), F.hash(*everything).alias("b"))
    return df.select(*columns, fp.alias("_row_fp")), None, True


def distinct_rows(df: DataFrame, family: str | None = None, columns=None) -> DataFrame:
    """Drop identical repeated rows of ``df``, then keep ``columns`` (default: all).

    Where the family promises that rows equal in their key are copies, only the key is
    compared. Otherwise rows are compared on the kept columns plus a 96-bit
    fingerprint of the whole row, so two rows that differ only in a dropped column
    both stay while the shuffle carries just the kept columns.
    """
    proj, key, has_fp = _projected(df, family, columns)
    out = proj.dropDuplicates(key) if key else proj.dropDuplicates()
    return out.drop("_row_fp") if has_fp else out


def clustered_distinct(df: DataFrame, family: str, by: Sequence[str] | None = None,
                       columns=None) -> DataFrame:
    """De-duplicate after hash-partitioning on ``by`` (default: the series key).

    A later window or aggregate keyed by ``by`` (or a superset) then needs no
    further shuffle: one exchange serves de-duplication and the series operator.
    """
    keys = list(by or SERIES_KEYS[family])
    proj, key, has_fp = _projected(df, family, columns)
    parted = proj.repartition(*keys)
    out = parted.dropDuplicates(key) if key else parted.dropDuplicates()
    return out.drop("_row_fp") if has_fp else out


def timestamp_seconds(start, end):
    """Whole seconds from ``start`` to ``end`` (truncated), as ``bigint``."""
    return F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end).cast("bigint")


def elapsed_seconds(start, end):
    """Seconds from ``start`` to ``end`` as a real number (microsecond precision)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / 1e6


def with_interval_deltas(df: DataFrame, series: Sequence[str], counters: Sequence[str],
                         order: str = "ts", first_full: bool = False,
                         prev_col: str | None = "prev_ts") -> DataFrame:
    """Replace each counter by its delta against the previous snapshot of its series.

    A fall of the counter counts as a restart (delta = current value). The first row
    of a series has no delta (null) unless ``first_full``, in which case it
    contributes its full value. ``prev_col`` receives the previous ``order`` value.
    Rows of a series that share an ``order`` value are ordered by their counters
    (nulls first), so the result never depends on the order rows arrived in.
    """
    w = Window.partitionBy(*series).orderBy(F.col(order).asc(), *[F.col(c).asc_nulls_first() for c in counters])
    prev_order = F.lag(order).over(w)
    has_prev = prev_order.isNotNull()
    cols = []
    for c in df.columns:
        if c in counters:
            delta = restart_delta(F.col(c), F.lag(c).over(w))
            first = F.col(c) if first_full else F.lit(None).cast("bigint")
            cols.append(F.when(has_prev, delta).otherwise(first).alias(c))
        else:
            cols.append(F.col(c))
    if prev_col:
        cols.append(prev_order.alias(prev_col))
    return df.select(*cols)


def top_k(df: DataFrame, group: Sequence[str], order: Sequence, k: int,
          rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    ``row_number`` filtered by a constant lets Spark insert a partial per-group limit
    before the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))
