"""Exact duplicates of whole texts, safe against groups that hold much of the corpus.

Texts are equal when they are identical without their white space.  The work runs in
three combining steps, and each compares the full text, not just its digest:

1. every task merges the equal rows it reads;
2. rows of one text meet in salted groups, which carry the ids of their members and their
   best row; a text gets one salt for every ``rows_per_group`` of its rows, so most texts
   have a single group and are settled here;
3. the salted groups of a larger text settle on one winner.  Only their best rows and
   sizes meet; the lists of members stay where they are and are told the winner.

No task ever holds more than about ``rows_per_group`` ids of one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import saved

#: Characters that don't count when texts are compared: [\x20\x09-\x0D].
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows_per_group: int = 20_000) -> DataFrame:
    """Which document stands for each group of equal texts.

    Of equal texts the row with the most characters in its original text stays, then the
    smallest id.  Returns a row for each input row: the id column, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space, in
    UTF-8).  Null, empty and blank texts are equal to each other.  Null ids lose ties
    against others; of rows that repeat the winning id exactly one is kept.  Other columns
    of ``docs`` are ignored.

    The texts that need more than one salt are broadcast as pairs of numbers; there are
    fewer of them than rows divided by ``rows_per_group``.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.col(id_col).alias("id"),
        normalised(F.col(text_col)).alias("content"),
        (-F.coalesce(F.length(text), F.lit(0))).alias("shortness"),
    ).withColumn("mark", F.xxhash64("content"))
    large = rows.groupBy("mark").count().where(F.col("count") > rows_per_group).select("mark", F.ceil(F.col("count") / rows_per_group).alias("salts"))
    salt = F.when(F.col("salts").isNotNull(), F.pmod(F.xxhash64("id"), F.col("salts")))
    rank = F.struct("shortness", F.col("id").isNull().alias("no_id"), "id")

    salted = (
        rows.join(F.broadcast(large), "mark", "left")
        .groupBy(F.sha2("content", 256).alias("digest"), "content", salt.alias("salt"))
        .agg(F.collect_list(F.struct("id")).alias("members"), F.min(rank).alias("best"))
        # a settled text isn't compared again
        .withColumn("content", F.when(F.col("salt").isNotNull(), F.col("content")))
    )
    salted = saved(salted.withColumn("size", F.size("members").cast("long")), "salted")
    settled = salted.where("salt IS NULL").select("digest", "members", "best", F.col("best").alias("winner"), F.col("size").alias("group_size"))

    partial = salted.where("salt IS NOT NULL")
    winners = partial.groupBy("digest", "content").agg(F.min("best").alias("winner"), F.sum("size").alias("group_size"), F.collect_list("salt").alias("salts"))
    told = winners.select("digest", "content", "winner", "group_size", F.explode("salts").alias("salt"))
    settled = settled.union(partial.join(told, ["digest", "content", "salt"]).select("digest", "members", "best", "winner", "group_size"))

    place = F.when(F.col("best").eqNullSafe(F.col("winner")), F.array_position("members", F.struct(F.col("winner.id").alias("id"))) - 1)
    return (
        settled.select("digest", "group_size", F.col("winner.id").alias("keep_id"), place.alias("place"), F.posexplode("members").alias("at", "member"))
        .select(
            F.col("member.id").alias(id_col), "keep_id", "group_size",
            F.coalesce(F.col("at") == F.col("place"), F.lit(False)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )
