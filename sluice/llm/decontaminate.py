"""Documents that contain passages of a benchmark.

Every document is read through windows about as long as the benchmark's items.  A window
and an item have 64-bit SimHash fingerprints of their word pairs.  A multi-index finds
all fingerprints within ``RADIUS`` bits: fingerprints that differ in at most 15 bits
differ in at most 3 bits of one of their four 16-bit blocks, so each item is listed under
every block value within 3 bits of its own.  Candidates are then verified exactly, by the
weighted share of five-word shingles that the passage and the item have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.storage import saved
from sluice.llm.words import PUNCTUATION, chunks, shingle_hashes, text_bytes, word_hashes, word_spans

RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)], dtype=np.int64)
SHINGLE = 5
#: Window lengths grow by this factor; an item is sought with the nearest length.
GRID = 1.15
CHUNK_BYTES = 1 << 18


def words_of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, word hashes, bounds) in chunks; ASCII punctuation doesn't count."""
    data, ends = text_bytes(column)
    for lo, hi in chunks(ends, CHUNK_BYTES):
        part = data[ends[lo]:ends[hi]]
        starts, stops, bounds = word_spans(part, ends[lo:hi + 1] - ends[lo], PUNCTUATION)
        yield lo, hi, word_hashes(part, starts, stops), bounds


def bit_sums(features: np.ndarray, longest: int) -> np.ndarray:
    """Running sums of the 64 bits of the features, as packed counters.

    Several counters share a 64-bit number.  They overflow into each other, but the
    difference of two sums has every count of its span right, up to ``longest`` features.
    """
    bits = np.unpackbits(features.view(np.uint8).reshape(-1, 8), axis=1)
    packed = bits.astype(np.min_scalar_type(longest), copy=False).view(np.uint64)
    sums = np.zeros((len(features) + 1, packed.shape[1]), dtype=np.uint64)
    np.cumsum(packed, axis=0, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """SimHash of the features from ``starts`` to ``stops``: each bit by majority."""
    counts = np.take(sums, stops, axis=0)
    counts -= np.take(sums, starts, axis=0)
    counts = counts.view(f"u{sums.shape[1] // 8}")
    return np.packbits(counts > ((stops - starts) // 2).astype(counts.dtype)[:, None], axis=1).view(np.uint64).ravel()


@dataclass
class SizeClass:
    """Items of about one length, listed by block values near to their own."""

    length: int
    items: np.ndarray
    prints: np.ndarray
    offsets: list[np.ndarray]
    listed: list[np.ndarray]


class ItemIndex:
    """Benchmark items, searchable by fingerprint; ``texts`` are few enough to broadcast.

    If they are only a part of the benchmark, ``total`` is the number of all its items and
    ``shared`` maps those of their shingles that several of all items have to how many do.
    """

    def __init__(self, ids: list, texts: list[str], total: int | None = None, shared: dict[int, int] | None = None):
        self.ids, self.shingles, self.lengths = ids, [], []
        prints, column = [], pa.array(texts, pa.string())
        for lo, hi, words, bounds in words_of(column):
            pairs, pair_bounds = shingle_hashes(words, bounds, 2)
            prints.append(fingerprints(bit_sums(pairs, len(pairs)), pair_bounds[:-1], pair_bounds[1:]))
            runs, run_bounds = shingle_hashes(words, bounds, SHINGLE)
            self.shingles += [np.unique(runs[run_bounds[i]:run_bounds[i + 1]]) for i in range(hi - lo)]
            self.lengths += np.diff(bounds).tolist()
        # a shingle that many items share says less about any one of them
        self.known, shared_by = np.unique(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]), return_counts=True)
        if shared:
            shared_by[np.searchsorted(self.known, np.array(list(shared), np.int64).view(np.uint64))] = list(shared.values())
        total = len(ids) if total is None else total
        self.weight = np.log1p(total / shared_by)
        self.other_weight = np.log1p(total)
        self.classes = []
        lengths, prints = np.array(self.lengths), np.concatenate([*prints, np.zeros(0, np.uint64)])
        self.longest = max([1, *(round(GRID ** (round(np.log(n) / np.log(GRID)))) for n in self.lengths if n)])
        steps = np.round(np.log(np.maximum(lengths, 1)) / np.log(GRID))
        for step in np.unique(steps[lengths > 0]):
            items = np.flatnonzero((steps == step) & (lengths > 0))
            offsets, listed = [], []
            for b in range(BLOCKS):
                keys = (block(prints[items], b)[:, None] ^ NEAR).astype(np.uint16).ravel()
                # the lists make up most of the index, so they take the smallest type that can hold them
                offsets.append(np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=1 << BLOCK_BITS))]).astype(np.min_scalar_type(len(keys))))
                listed.append((np.argsort(keys, kind="stable") // len(NEAR)).astype(np.min_scalar_type(len(items))))
            self.classes.append(SizeClass(max(1, round(GRID ** step)), items, prints[items], offsets, listed))

    def similarity(self, item: int, runs: np.ndarray) -> float:
        """Weighted similarity of the item and the item-sized passage among ``runs``, shingles in text order, that holds most of it."""
        own = self.shingles[item]
        size = max(1, self.lengths[item] - SHINGLE + 1)
        weights = self.weight[np.searchsorted(self.known, own)]
        at = np.minimum(np.searchsorted(own, runs), len(own) - 1)
        held = np.concatenate([[0.0], np.cumsum(np.where(own[at] == runs, weights[at], 0.0))])
        first = int(np.argmax(held[size:] - held[:-size])) if len(runs) > size else 0
        passage = np.unique(runs[first:first + size])
        common = np.isin(own, passage, assume_unique=True)
        return float(weights[common].sum() / (weights.sum() + (len(passage) - common.sum()) * self.other_weight))


def block(prints: np.ndarray, b: int) -> np.ndarray:
    return ((prints >> np.uint64(b * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


def windows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of overlapping windows over each text; the last may be cut short by a stride."""
    stride = max(1, length // 6)
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, np.maximum(0, -(-(sizes - length) // stride)) + 1, 0)
    first = np.cumsum(counts) - counts
    starts = (np.arange(counts.sum()) - np.repeat(first, counts)) * stride + np.repeat(bounds[:-1], counts)
    return starts, np.minimum(starts + length, np.repeat(bounds[1:], counts))


def candidates(size: SizeClass, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, item of the class) for all fingerprints within the radius."""
    hits = []
    for b in range(BLOCKS):
        value = block(prints, b)
        first = size.offsets[b][value].astype(np.int64)
        count = size.offsets[b][value + 1] - first
        window = np.flatnonzero(count)
        count, first = count[window], first[window]
        window, inner = np.repeat(window, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item = size.listed[b][np.repeat(first, count) + inner]
        near = np.bitwise_count(prints[window] ^ size.prints[item]) <= RADIUS
        hits.append(window[near] * len(size.items) + item[near])
    hits = np.unique(np.concatenate(hits))
    return hits // len(size.items), hits % len(size.items)


def _search(index, minimum: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemIndex = index.value
        for batch in batches:
            ids, texts = batch.columns
            for lo, _, words, bounds in words_of(texts):
                pairs, pair_bounds = shingle_hashes(words, bounds, 2)
                sums = bit_sums(pairs, items.longest)
                runs, run_bounds = shingle_hashes(words, bounds, SHINGLE)
                best: dict[tuple[int, int], float] = {}
                for size in items.classes:
                    starts, stops = windows(pair_bounds, max(1, size.length - 1))
                    window, item = candidates(size, fingerprints(sums, starts, stops))
                    docs = np.searchsorted(pair_bounds, starts[window], side="right") - 1
                    for doc, start, i in zip(docs.tolist(), (starts[window] - pair_bounds[docs]).tolist(), size.items[item].tolist()):
                        if best.get((doc, i), 0) < 1:
                            low = run_bounds[doc] + max(0, start - size.length // 4)
                            near = runs[low:min(run_bounds[doc + 1], run_bounds[doc] + start + size.length + size.length // 4 + 1)]
                            best[doc, i] = max(best.get((doc, i), 0), items.similarity(i, near)) if len(near) else 0
                found = [(lo + doc, i, s) for (doc, i), s in best.items() if s >= minimum]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([f[0] for f in found], pa.int64())), pa.array([items.ids[f[1]] for f in found], batch_type(items.ids)), pa.array([f[2] for f in found], pa.float64())],
                    ["id", "item", "similarity"])
    return search


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every item's distinct shingles, with the item's block."""
    for batch in batches:
        blocks, texts = batch.columns
        for lo, hi, words, bounds in words_of(texts):
            runs, run_bounds = shingle_hashes(words, bounds, SHINGLE)
            own = [np.unique(runs[run_bounds[i]:run_bounds[i + 1]]) for i in range(hi - lo)]
            of = np.repeat(np.arange(lo, hi), [len(o) for o in own])
            yield pa.RecordBatch.from_arrays([blocks.take(pa.array(of)), pa.array(np.concatenate(own).astype(np.uint64).view(np.int64))], ["block", "shingle"])


def batch_type(ids: list) -> pa.DataType:
    return pa.array(ids).type


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", minimum: float = 0.8, items_per_block: int = 20_000,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with their ``similarity``.

    Case and ASCII punctuation don't count.  The benchmark is searched in blocks of about
    ``items_per_block`` items, each broadcast (about 6 KB an item) and sought in one pass over the documents; shingles are weighted by how many items of the
    whole benchmark share them, so the blocks don't change the result.  Documents are never collected or shuffled.
    Items of fewer than five words are found only as whole texts of the same words: such phrases turn up in
    ordinary texts and show no leak.  Null, empty or wordless texts and items match nothing; items with a null id are
    skipped, documents with one are reported with it.  Without items or documents the
    result is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.lower(F.col(item_text_col).cast("string")).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("item", items.schema["item"].dataType), T.StructField("similarity", T.DoubleType())])
    total = items.count()
    blocks = max(1, -(-total // items_per_block))
    block_of = F.pmod(F.xxhash64("item"), F.lit(blocks))
    if blocks > 1:
        shingles = items.select(block_of.alias("block"), "text").mapInArrow(_item_shingles, "block long, shingle long")
        shared = saved(shingles.groupBy("shingle").agg(F.count("*").alias("items"), F.collect_set("block").alias("blocks")).where("items > 1"), "shared_shingles")
    found = None
    for b in range(blocks):
        rows = items.where(block_of == b).orderBy("item", "text").collect()
        counts = {r["shingle"]: r["items"] for r in shared.where(F.array_contains("blocks", F.lit(b).cast("long"))).collect()} if blocks > 1 else None
        index = spark.sparkContext.broadcast(ItemIndex([r["item"] for r in rows], [r["text"] for r in rows], total, counts))
        part = texts.mapInArrow(_search(index, minimum), schema) if rows else spark.createDataFrame([], schema)
        found = part if found is None else found.union(part)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, all columns unchanged.

    Rows with a null id can't be told apart and stay.
    """
    found = benchmark_passages(docs, benchmark, id_col, text_col, **settings).select(F.col(id_col).alias("_found")).distinct()
    return docs.join(found, docs[id_col] == F.col("_found"), "left_anti")
