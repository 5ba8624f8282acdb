"""A Merkle manifest: one digest that stands for a whole dataset, and a proof for every row of it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree. At each level runs of
``FANOUT`` nodes become one. A run is spread into as many columns by conditional aggregates: all of them joined give the
parent's digest, all but one give the siblings that prove the one left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 8
SLOTS = [f"slot{k}" for k in range(FANOUT)]
#: Bits below the partition number in Spark's ids of rows.
ROW_BITS = 33


def row_digest(*columns: Column) -> Column:
    """SHA-256, as lower-case hex, of values that can't be mistaken for others: null is ``-``, others have their length in front."""
    said = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in said]), 256)


def in_order(rows: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write ``rows`` to ``path``, sorted by ``order``, and add ``at``, their place from 0.

    Rows are sorted in ranges, which equal ones may share among them, and numbered from one count per range.
    """
    spread = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order, "copy").drop("copy")
    ordered = spread.sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    ordered.write.parquet(path)
    written = rows.sparkSession.read.schema(ordered.schema).parquet(path).withColumn("part", F.shiftright("id", ROW_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = written.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return written.join(starts, "part").select(*rows.columns, place.alias("at"))


def _joined(nodes: list[Column]) -> Column:
    return F.concat_ws("", *nodes) if nodes else F.lit("")


def _grow(nodes: DataFrame, path: str, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Write the levels of trees over ``nodes`` (tree, at, n, node); return them from below, and the trees' roots.

    ``n`` counts the nodes that a tree has at the level. A tree that is down to one node takes it up unchanged.
    """
    levels = []
    for level in range(height):
        slots = [F.first(F.when(F.col("at") % FANOUT == k, F.col("node")), ignorenulls=True).alias(slot) for k, slot in enumerate(SLOTS)]
        runs = nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at")).agg(F.first("n").alias("n"), *slots)
        runs.write.parquet(f"{path}/{level}")
        levels.append(nodes.sparkSession.read.schema(runs.schema).parquet(f"{path}/{level}"))
        digests = [F.col(slot)["digest"] for slot in SLOTS]
        nodes = levels[-1].select(
            "tree", "at", F.ceil(F.col("n") / FANOUT).alias("n"),
            F.struct(F.when(F.col("n") > 1, F.sha2(_joined(digests), 256)).otherwise(digests[0]).alias("digest")).alias("node"))
    return levels, nodes


def _prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Walk down from ``above`` (tree, at, path, and what is carried): per node of the lowest level its ``node`` and path."""
    carried = [c for c in above.columns if c not in ("tree", "at", "path")]
    for level in reversed(levels):
        digests = [F.col(slot)["digest"] for slot in SLOTS]
        runs = F.array(*[F.struct(
            F.lit(k).alias("slot"), F.col(slot).alias("node"),
            F.struct(_joined(digests[:k]).alias("left"), _joined(digests[k + 1:]).alias("right")).alias("siblings"))
            for k, slot in enumerate(SLOTS)])
        below = level.join(above, ["tree", "at"]).select("tree", "at", "n", "path", *carried, F.explode(runs).alias("run")).where("run.node IS NOT NULL")
        above = below.select(
            "tree", (F.col("at") * FANOUT + F.col("run.slot")).alias("at"), F.col("run.node").alias("node"), *[c for c in carried if c != "node"],
            F.when(F.col("n") > 1, F.concat(F.array("run.siblings"), F.col("path"))).otherwise(F.col("path")).alias("path"))
    return above


def _height(most: int | None) -> int:
    """Levels that reduce ``most`` nodes to one, at least 1."""
    height = 1
    while (most or 0) > FANOUT ** height:
        height += 1
    return height


def build(leaves: DataFrame, folder: str, group: str, order: str, digest: str) -> DataFrame:
    """The manifest of ``leaves``: per row ``row`` (a struct of its columns), ``subroot``, ``root`` and ``path``.

    Rows of one ``group`` (null is one too, and the first) follow each other by ``order``, which may repeat or be null, and by
    ``digest``, their SHA-256 in hex. ``path`` lists from the leaf up what stands to the left and right of it in each run; for
    the last tree these are other groups. An empty table gives an empty manifest. ``folder`` gets intermediate
    tables and must be new and shared by all executors.
    """
    spark = leaves.sparkSession
    rows = leaves.select(F.col(group).alias("name"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct(*leaves.columns).alias("row"))
    placed = in_order(rows, f"{folder}/leaves", ["name", "key", "digest"])
    groups = placed.groupBy("name").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    in_order(groups, f"{folder}/ordered-groups", ["name"]).withColumnRenamed("at", "tree").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    most, trees = groups.agg(F.max("n"), F.count(F.lit(1))).first()

    nodes = placed.join(groups.withColumnRenamed("name", "group"), F.col("name").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("at") - F.col("first")).alias("at"), "n", F.struct("digest", "row").alias("node"))
    levels, subroots = _grow(nodes, f"{folder}/rows", _height(most))
    of_groups, root = _grow(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(trees).alias("n"), "node"),
                            f"{folder}/roots", _height(trees))
    siblings = "array<struct<left: string, right: string>>"
    top = root.select("tree", "at", F.array().cast(siblings).alias("path"), F.col("node.digest").alias("root"))
    proved = _prove(of_groups, top).select(
        F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "path", "root", F.col("node.digest").alias("subroot"))
    return _prove(levels, proved).select("node.row", "subroot", "root", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's ``digest`` and its ``path`` lead to."""
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof(path: Column) -> Column:
    """All siblings on a ``path`` as one text, level by level."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")
