"""A Merkle tree over a dataset: one root vouches for all rows, a short proof for each.

Every row is a leaf, the rows of each group form a tree, and the groups' roots form one more
tree above them.  The leaves of a group are ordered and parted into aligned blocks of
``BLOCK``.  A block holds each of its levels as one string of hex digests, so SQL functions
do the work: substrings of fixed width are hashed to parents, and the substrings on either
side of a node are the siblings that its proof needs.  The blocks' own roots are the nodes of
the next round, until one root is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import bound
from sluice.llm.storage import saved

BRANCHES, DIGITS, LEVELS = 8, 64, 3
BLOCK = BRANCHES ** LEVELS
#: ``monotonically_increasing_id`` counts the rows of a partition in its lower 33 bits.
ROW_MASK = (1 << 33) - 1


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value preceded by its length in bytes, or ``-`` where it is null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _ordered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, gapless from 0, and the tree's ``size``.

    Rows are sorted across tasks; a task only needs to know how many rows of a tree come before its own.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = saved(rows.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_MASK))), "ordered")
    parts = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    parts = parts.selectExpr(
        "tree", "task", "sum(rows) OVER (PARTITION BY tree) AS size",
        "sum(rows) OVER (PARTITION BY tree ORDER BY task) - rows - first AS shift")
    return rows.join(parts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def _parents(level: Column) -> Column:
    """The level above: every run of ``BRANCHES`` digests becomes one."""
    width = BRANCHES * DIGITS

    def hashed(digests: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.length(digests) - 1) / width).cast("int"))
        return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(digests, i * width + 1, F.lit(width)), 256)), "")

    return bound(level, hashed)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of ordered nodes with their levels as strings and their top node."""
    in_order = F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "node", "item")))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("place")).agg(in_order.alias("members"))
    blocks = saved(blocks.withColumn("level0", F.array_join(F.transform("members", lambda m: m["node"]), "")), "blocks")
    for i in range(LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", _parents(F.col(f"level{i}")))
    # a tree of a single block ends where one node is left
    used = F.when(F.col("size") > BLOCK, LEVELS).otherwise(sum((F.col("size") > BRANCHES ** i).cast("int") for i in range(LEVELS)))
    levels = F.array(*[F.col(f"level{i}") for i in range(LEVELS + 1)])
    return saved(blocks.select("tree", "size", "place", "members", used.alias("used"), levels.alias("levels"), F.get(levels, used).alias("top")), "levels")


def _siblings(level: Column, at: Column) -> Column:
    """The digests on either side of node ``at`` that are hashed together with it."""
    before = F.pmod(at, F.lit(BRANCHES))
    return F.struct(
        F.substring(level, (at - before) * DIGITS + 1, before * DIGITS).alias("left"),
        F.substring(level, (at + 1) * DIGITS + 1, (BRANCHES - 1 - before) * DIGITS).alias("right"),
    )


def _paths(nodes: DataFrame, largest: int, grouped: bool) -> DataFrame:
    """Every node's ``item`` with the siblings on its ``path`` to the ``root`` and its tree's own ``subroot``."""
    blocks = _blocks(nodes)
    if largest > BLOCK:
        tops = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), "place", F.col("top").alias("node"), F.lit("").alias("item"))
        above = _paths(tops, -(-largest // BLOCK), grouped).select("tree", "place", "path", "subroot", "root")
    elif grouped:
        subroots = _ordered(blocks.select(F.lit("").alias("tree"), F.col("tree").alias("item"), F.col("top").alias("node")), ["item"])
        groups = _paths(subroots, subroots.count(), False)
        above = groups.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("node").alias("subroot"), "root")
    else:
        above = blocks.select("tree", "place", F.array().cast("array<struct<left: string, right: string>>").alias("path"), F.col("top").alias("subroot"), F.col("top").alias("root"))

    def traced(m: Column) -> Column:
        at = F.pmod(m["at"], F.lit(BLOCK)).cast("int")
        steps = [_siblings(F.get("levels", F.lit(i)), F.floor(at / BRANCHES ** i).cast("int")) for i in range(LEVELS)]
        return F.struct(m["at"].alias("place"), m["node"].alias("node"), m["item"].alias("item"), F.concat(F.slice(F.array(*steps), F.lit(1), F.col("used")), F.col("above")).alias("path"))

    joined = blocks.join(above.withColumnRenamed("path", "above"), ["tree", "place"])
    return joined.select("tree", "subroot", "root", F.explode(F.transform("members", traced)).alias("m")).select("tree", "subroot", "root", "m.*")


def merkle_proofs(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", received: Column | None = None) -> DataFrame:
    """Every row's leaf, roots and proof, and whether the row as received still leads to the root.

    A leaf is ``leaf_digest`` of ``columns``.  The leaves of a group are ordered by id (nulls
    first, equal ids by leaf), the groups by name in bytes (null first); a lone node is its
    own root.  ``received`` is the digest of the row that is to be checked, by default the leaf
    itself.  Returns a row for each input row: the id column, ``leaf``, ``subroot`` (of the
    group), ``root``, ``path`` (siblings to the left and right on each level, upwards),
    ``folded_root`` (the root that the received row leads to) and ``verified``.  Repeated
    rows are leaves of their own; an empty table has none.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaf = leaf_digest(*[F.col(c) for c in columns])
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("node"), (leaf if received is None else received).alias("received"))
    leaves = _ordered(rows, ["id", "node", "received"]).select("tree", "size", "place", "node", F.struct("id", "received").alias("item"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    proofs = _paths(leaves, largest, True)
    folded = F.aggregate("path", F.col("item.received"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    return proofs.select(
        F.col("item.id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "path", folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
