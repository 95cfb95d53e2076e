"""Near-duplicate documents by min-max hashing.

Texts are compared as sets of word shingles.  Each seeded permutation of the shingle
hashes yields two signature values, the smallest and the largest, so a signature costs
half the hash evaluations of plain MinHash.  Bands of the signature name buckets; two
texts that share a bucket are a candidate pair.  With the defaults (36 bands of 6
values) a pair of similarity 0.8 misses every bucket with a chance of 2 in 100,000.

All candidates are decided on full shingle sets, without listing all pairs of a bucket:

1. texts with equal shingle sets form one class, and one document stands for it;
2. in each bucket, every member is compared with the smallest id, the leader;
3. members that aren't linked to their leader may still be linked to other members.  Such
   a pair must differ from the leader in the same shingles, and more so the more either
   differs; so it has a shingle in common among the first few of each one's differences,
   and only members that meet there are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.components import connected_components
from sluice.llm.storage import saved
from sluice.llm.words import mix, shingle_chunks, shingle_sets


#: Size of the bitmaps that tell most pairs apart without their texts.
BITS = 1024


def min_max_signature(hashes: np.ndarray, bounds: np.ndarray, permutations: int) -> np.ndarray:
    """Smallest and largest value of each text's hashes under each permutation.

    One row for each text, ``2 * permutations`` columns; every text needs a shingle.
    """
    seeds = np.random.default_rng(7).integers(0, 1 << 63, permutations, dtype=np.uint64)
    out = np.empty((len(bounds) - 1, 2 * permutations), dtype=np.uint64)
    for i, seed in enumerate(seeds):
        order = (hashes ^ seed) * (seed * np.uint64(2) + np.uint64(1))
        out[:, 2 * i] = np.minimum.reduceat(order, bounds[:-1])
        out[:, 2 * i + 1] = np.maximum.reduceat(order, bounds[:-1])
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key for each text and band; the band's number is part of the key."""
    values = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2])
    for i in range(values.shape[2]):
        keys = mix(keys ^ values[:, :, i]) + np.uint64(i)
    return keys.view(np.int64)


def _sketches(shingle: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for lo, hi, hashes, bounds in shingle_chunks(texts, shingle):
                full = np.flatnonzero(np.diff(bounds))
                sizes, sets = np.zeros(hi - lo, np.int64), [None] * (hi - lo)
                for i in full:
                    distinct = np.unique(hashes[bounds[i]:bounds[i + 1]])
                    sizes[i] = len(distinct)
                    sets[i] = hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()
                keys: list = [None] * (hi - lo)
                if len(full):
                    cut = np.append(bounds[full], bounds[-1])
                    for i, row in zip(full, band_keys(min_max_signature(hashes, cut, bands * rows // 2), bands)):
                        keys[i] = row
                yield pa.RecordBatch.from_arrays(
                    [ids[lo:hi], pa.array(sizes), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_key", "bands"])
    return sketch


def first_differences(text: np.ndarray, leader: np.ndarray, percent: int) -> np.ndarray:
    """Shingles by which the set differs from the leader's, as many as can't all be missed.

    Sets x and y are similar enough when at most ``c * (|x| + |y|)`` shingles are in only one
    of them, with ``c = (100 - percent) / (100 + percent)``.  If y isn't similar to the leader,
    this bounds how many of their differences from it x and y share; the rest, plus one, is
    what each has to show.  All sets list their own shingles before the missing ones.
    """
    own, missing = np.setdiff1d(text, leader, assume_unique=True), np.setdiff1d(leader, text, assume_unique=True)
    c, apart = (100 - percent) / (100 + percent), len(own) + len(missing)
    if apart <= c * (len(text) + len(leader)):
        shared = (apart + c * (len(leader) - len(text))) / 2
    else:
        shared = (apart - c * (len(leader) + len(text))) / 2
    return np.concatenate([own, missing])[:apart - max(1, int(np.ceil(shared - 1e-6))) + 1]


def bitmap(values: np.ndarray) -> np.ndarray:
    """``BITS`` bits as 64-bit numbers; each value sets one."""
    bits = np.zeros(BITS, dtype=np.uint8)
    bits[(values % np.uint64(BITS)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _overlaps(shingle: int, percent: int, differences: bool):
    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, text_a, text_b = batch.columns
            linked, first, apart, size, bits = [], [], [], [], []
            for x, y in zip(shingle_sets(text_a, shingle), shingle_sets(text_b, shingle)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
                first.append(first_differences(x, y, percent).view(np.int64) if differences else None)
                apart.append(len(x) + len(y) - 2 * shared)
                size.append(len(x))
                bits.append(bitmap(np.setxor1d(x, y, assume_unique=True)) if differences else None)
            yield pa.RecordBatch.from_arrays(
                [a, b, pa.array(linked, pa.bool_()), pa.array(first, pa.list_(pa.int64())), pa.array(apart, pa.int64()), pa.array(size, pa.int64()), pa.array(bits, pa.list_(pa.int64()))],
                ["a", "b", "linked", "differences", "apart", "size", "bits"])
    return overlap


def _compared(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int, differences: bool = False) -> DataFrame:
    """Pairs ``a``, ``b``, whether their full shingle sets are similar enough, and how a differs from b."""
    id_type = pairs.schema["a"].dataType
    schema = T.StructType([
        T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("linked", T.BooleanType()), T.StructField("differences", T.ArrayType(T.LongType())),
        T.StructField("apart", T.LongType()), T.StructField("size", T.LongType()), T.StructField("bits", T.ArrayType(T.LongType())),
    ])
    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_overlaps(shingle, percent, differences), schema)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80, bands: int = 36, rows: int = 6,
) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked when ``100 * intersection >= percent * union`` holds for their
    sets of ``shingle``-word runs.  Returns a row for each input row: the id column,
    ``n_shingles``, ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (the id is its component's).  Null and empty texts have no shingles and are
    linked with nothing.  A row with a null id has a null component and is kept.  Rows that
    repeat an id count as one document and get the same component.  Other columns of
    ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
    ])
    sketches = saved(texts.mapInArrow(_sketches(shingle, bands, rows), schema), "sketches")
    classes = saved(sketches.where("set_key IS NOT NULL AND id IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("rep")), "classes")

    in_class = sketches.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    members = in_class.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").drop("last")
    led = members.join(leaders, "bucket").where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    led = saved(_compared(led, texts, shingle, percent, differences=True), "led")
    linked = led.where("linked").select("a", "b")
    components = connected_components(linked)

    unsettled = led.where("NOT linked").select("b").distinct()
    # a quarter of the bitmap travels with each difference, the whole one only meets the pairs that it doesn't settle
    small = [reduce(Column.bitwiseOR, [F.get("bits", F.lit(i + 4 * q)) for q in range(BITS // 256)]).alias(f"bits{i}") for i in range(4)]
    shown = led.join(unsettled, "b").join(components.withColumnRenamed("node", "a"), "a", "left").select(
        F.col("b").alias("leader"), "a", "linked", F.coalesce("component", "a").alias("component"), "apart", "size", *small, F.posexplode("differences").alias("place", "difference"))
    other = shown.drop("linked").withColumnsRenamed({c: f"{c}_b" for c in shown.columns if c not in ("leader", "difference")})
    # a similar pair shares this many differences, so one of them is early enough in both lists
    shared = F.greatest(F.lit(1), F.ceil((F.col("apart") + F.col("apart_b") - (F.col("size") + F.col("size_b")) * ((100 - percent) / (100 + percent))) / 2 - 1e-6))
    early = (F.col("place") <= F.col("apart") - shared) & (F.col("place_b") <= F.col("apart_b") - shared)

    def only(one: list[Column], two: list[Column]) -> Column:
        """Bits that one has set alone; each stands for a difference that they don't share."""
        return sum(F.bit_count(x.bitwiseAND(F.bitwise_not(y))) for x, y in zip(one, two))

    def enough(one: list[Column], two: list[Column]) -> Column:
        return (F.col("apart") - only(one, two) >= shared) & (F.col("apart_b") - only(two, one) >= shared)

    met = shown.where("NOT linked").join(other, ["leader", "difference"]).where(
        (F.col("component") != F.col("component_b")) & early & enough(*([F.col(f"bits{i}{side}") for i in range(4)] for side in ("", "_b"))))
    met = met.select("leader", "a", "a_b", "apart", "apart_b", "size", "size_b").distinct()
    marks = led.select(F.col("b").alias("leader"), "a", "bits")
    both = met.join(marks, ["leader", "a"]).join(marks.withColumnsRenamed({"a": "a_b", "bits": "bits_b"}), ["leader", "a_b"])
    apart = both.where(enough(*([F.get(c, F.lit(i)) for i in range(BITS // 64)] for c in ("bits", "bits_b")))).select(F.least("a", "a_b").alias("a"), F.greatest("a", "a_b").alias("b")).distinct()
    late = saved(_compared(apart, texts, shingle, percent), "late").where("linked").select("a", "b")
    if not late.isEmpty():
        components = connected_components(linked.union(late))

    found = classes.join(components, classes.rep == components.node, "left").select("set_key", F.coalesce("component", "rep").alias("component_id"))
    return (
        sketches.select("id", "n_shingles", "set_key").join(found, "set_key", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, all columns unchanged."""
    dropped = near_duplicates(docs, id_col, text_col, **settings).where("NOT kept").select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == F.col("_dropped"), "left_anti")
