"""Mixing of sources to target weights, with budgets handed down a tree.

Sources form a tree, for example domain, language, source.  A budget of tokens is handed
from each node to its children by their weights.  No child gets more than all documents
below it can give in the allowed number of epochs; what one can't use goes to its
siblings first, and only what all of them can't use is left to the level above.  Each
leaf then reads its documents in seeded random orders, one for each epoch, and stops where
its budget ends.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import saved

#: Each leaf's random order is summed up in so many buckets to find where its budget ends.
ORDER_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words, a measure of tokens that needs no vocabulary."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: int, budget: float, epochs: int, weights: dict[tuple, float]) -> DataFrame:
    """The tokens that each leaf shall give: ``leaves`` (``path``, ``tokens``) with a ``budget``.

    ``weights`` has a number for any node of the tree, relative to its siblings, by its path
    from the top; others weigh 1.  Siblings share by water-filling: all rise to one level of
    tokens per weight, and those that run dry stay behind.
    """
    known = F.from_json(F.lit(json.dumps({json.dumps(list(k), ensure_ascii=False, separators=(",", ":")): float(w) for k, w in weights.items()})), "map<string,double>")
    nodes = leaves.select(F.array().cast("array<string>").alias("parent"), F.lit(float(budget)).alias("budget")).distinct()
    for depth in range(1, levels + 1):
        path = F.slice("path", 1, depth)
        children = (
            leaves.groupBy(path.alias("node")).agg((F.sum("tokens") * epochs).cast("double").alias("most"))
            .withColumn("weight", F.coalesce(F.try_element_at(known, F.to_json("node", {"ignoreNullFields": "false"})), F.lit(1.0)))
            .where("weight > 0").withColumn("parent", F.slice("node", 1, depth - 1))
        )
        by_need = Window.partitionBy("parent").orderBy(F.col("most") / F.col("weight"), "node")
        before = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        shared = children.join(nodes, "parent").withColumn("rise", (F.col("budget") - before) / rest)
        level = F.max("rise").over(Window.partitionBy("parent"))
        nodes = shared.select(F.col("node").alias("parent"), F.least("most", F.col("weight") * F.greatest(level, F.lit(0.0))).alias("budget"))
    return leaves.join(nodes.withColumnRenamed("parent", "path"), "path", "left").select("path", "tokens", F.coalesce("budget", F.lit(0.0)).alias("budget"))


def mix_sources(
    docs: DataFrame, levels: list[str], share: float, weights: dict[tuple, float] | None = None, epochs: int = 4,
    id_col: str = "doc_id", text_col: str = "text", seed: int = 0,
) -> DataFrame:
    """``docs`` with ``tokens`` and ``copies``, how often the mixture holds each document.

    The mixture has ``share`` times the tokens of ``docs`` as far as ``epochs`` passes allow.
    ``levels`` names the columns of the tree from the top; null is a value of its own.
    A document counts fully or not at all, so a leaf may fall short by less than one
    document.  Null and empty texts have no tokens and come along where their place in the
    order is reached.  Rows that repeat an id go together.  Input columns named ``tokens``
    or ``copies`` are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("tokens", "copies")]
    rows = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("row"), F.array(*[docs[c].cast("string") for c in levels]).alias("path"),
        docs[id_col].alias("id"), word_count(docs[text_col]).alias("tokens"))
    facts = saved(rows.select("path", "id", "tokens"), "tokens")
    leaves = saved(facts.groupBy("path").agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, len(levels), total * share, epochs, weights or {}).select(
        "path", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).alias("full"), "tokens", "budget",
    ).select("path", "full", (F.col("budget") - F.col("full") * F.col("tokens")).alias("left"))
    plan = saved(plan, "plan")

    def order(full: Column) -> Column:
        return F.xxhash64("id", full, F.lit(seed))

    # where the last, partial epoch of each leaf ends: first by bucket, then exactly within one bucket
    bucket = F.pmod(F.shiftright("order", 52), F.lit(ORDER_BUCKETS))
    placed = facts.join(plan, "path").withColumn("order", order(F.col("full"))).withColumn("bucket", bucket)
    sums = placed.groupBy("path", "bucket").agg(F.sum("tokens").alias("tokens"))
    up_to = F.sum("tokens").over(Window.partitionBy("path").orderBy("bucket"))
    reached = sums.withColumn("up_to", up_to).join(plan.select("path", "left"), "path")
    cut = reached.where("up_to > left").groupBy("path").agg(F.min("bucket").alias("bucket"), F.min(F.struct("bucket", (F.col("up_to") - F.col("tokens")).alias("before")))["before"].alias("before"))
    cut = saved(cut, "cut")
    inside = placed.join(cut, ["path", "bucket"]).groupBy("path", "order", "before", "left").agg(F.sum("tokens").alias("tokens"))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("path").orderBy("order"))
    last = inside.withColumn("running", running).where("running <= left").groupBy("path").agg(F.max("order").alias("last"))
    plan = saved(plan.join(cut.select("path", "bucket"), "path", "left").join(last, "path", "left"), "plan")

    order_now = order(F.col("full"))
    at = F.pmod(F.shiftright(order_now, 52), F.lit(ORDER_BUCKETS))
    taken = (F.col("left") > 0) & (F.col("bucket").isNull() | (at < F.col("bucket")) | ((at == F.col("bucket")) & F.coalesce(order_now <= F.col("last"), F.lit(False))))
    return rows.join(plan, "path").select("row.*", "tokens", (F.col("full") + taken.cast("int")).cast("int").alias("copies"))
