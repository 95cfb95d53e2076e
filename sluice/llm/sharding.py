"""A uniform random shuffle into shards of exactly equal size.

The number of rows that each input partition sends to each shard is drawn first, from
the distribution that a uniform shuffle of all rows would give (a communication matrix
with hypergeometric entries).  Every partition then orders its own rows at random and
cuts them by those numbers, so shard sizes are exact without any global sort.  After
the exchange, the rows of a shard are ordered at random again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` counts the rows of a partition in its lower 33 bits.
ROW_BITS = 33


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good, for any population size.

    Inverts the distribution over the values within 12 standard deviations of its mode.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    spread = 12 * (draws * (good / total) * (bad / total) * max(1, total - draws) / max(1, total - 1)) ** 0.5 + 12
    mode = (draws + 1) * (good + 1) // (total + 2)
    values = np.arange(max(low, int(mode - spread)), min(high, int(mode + spread)) + 1, dtype=np.float64)
    k = values[:-1]
    log_ratio = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    log_mass = np.concatenate([[0.0], np.cumsum(log_ratio)])
    mass = np.cumsum(np.exp(log_mass - log_mass.max()))
    return int(values[min(np.searchsorted(mass, rng.random() * mass[-1], side="right"), len(values) - 1)])


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows from each partition to each shard; both margins are exact."""
    rng = np.random.default_rng(seed)
    room = list(shard_rows)
    matrix = []
    for rows in partition_rows:
        free, left, sent = sum(room), rows, []
        for s, space in enumerate(room):
            free -= space
            taken = hypergeometric(rng, space, free, left)
            sent.append(taken)
            left -= taken
            room[s] -= taken
        matrix.append(sent)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, rows_per_block: int = 100_000) -> DataFrame:
    """``docs`` with the columns ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row and every arrangement of the rows is equally
    likely.  Values don't matter, so nulls, ties and repeated rows are rows like any
    other; an empty table stays empty.  Input columns named ``shard`` or ``slot`` are
    replaced.  The input is checkpointed first: its partitions must not change between
    counting and dealing.  The driver holds one number for each partition and shard.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(kept)]).checkpoint()
    source = F.spark_partition_id()
    counts = {r["source"]: r["count"] for r in rows.groupBy(source.alias("source")).count().collect()}
    total, sources = sum(counts.values()), sorted(counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([counts[p] for p in sources], sizes, seed)
    cuts = [{"source": p, "cuts": np.cumsum(sent).tolist()} for p, sent in zip(sources, matrix)]
    cuts = F.from_json(F.lit(json.dumps(cuts)), "array<struct<source: int, cuts: array<bigint>>>")

    # the order within a partition is random; the row id then tells a row's place in it
    mixed = rows.withColumn("order", F.rand(seed)).sortWithinPartitions("order")
    placed = mixed.withColumn("place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))).withColumn("source", source)
    blocks = max(1, -(-total // (shards * rows_per_block)))
    dealt = (
        placed.join(F.broadcast(rows.sparkSession.range(1).select(F.inline(cuts))), "source")
        .withColumn("shard", F.size(F.filter("cuts", lambda cut: cut <= F.col("place"))))
        .withColumn("block", F.pmod(F.xxhash64("order"), F.lit(blocks)))
        .withColumn("again", F.xxhash64("order", F.lit("again")))
        .drop("order", "place", "source", "cuts")
    )
    # a shard is ordered in blocks of bounded size, each of which starts where the one before it ends
    starts = dealt.groupBy("shard", "block").count().withColumn(
        "start", F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("again"))
    return (
        dealt.withColumn("within", within)
        .join(F.broadcast(starts.drop("count")), ["shard", "block"])
        .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
    )
