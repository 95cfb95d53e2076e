"""The corpus jobs and the pipeline over the sample tables, and parts of the operators against plain versions."""
import math
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import jobs
from sluice.llm.decontaminate import benchmark_passages, drop_contaminated
from sluice.llm.quality import FEATURES, Field, drop_low_quality
from sluice.llm.sharding import hypergeometric


def invented_text(rng, words):
    """Made-up words for the tests."""
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(words))


def test_the_pipeline_keeps_whole_documents_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf0001)
    assert kept.select(docs.columns).exceptAll(docs).isEmpty()
    rows = kept.select("doc_id", "text", "shard").collect()
    assert 0.5 * docs.count() < len(rows) == len({r.doc_id for r in rows}) == len({r.text for r in rows})
    sizes = [sum(r.shard == s for r in rows) for s in range(24)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert benchmark_passages(kept, spark.read.parquet(f"{sf0001}/benchmark.parquet")).isEmpty()


@pytest.mark.parametrize("job, threshold", [(jobs.quality_job, 0.3), (jobs.toxicity_job, 0.5)])
def test_scores_are_judged_and_a_fifth_is_held_out(spark, sf0001, job, threshold):
    rows = job(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= threshold)
    learned = jobs.training_labels(spark, sf0001).select("doc_id").collect()
    assert learned and not {r.doc_id for r in learned} & {r.doc_id for r in rows if r.held_out}


def test_pages_come_back_from_their_archives(spark, sf0001):
    pages = {r.page_id: len((r.html or "").encode()) for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    rows = jobs.web_archive_job(spark, sf0001).collect()
    assert {r.page_id: r.payload_bytes for r in rows} == pages and len(rows) == len(pages)
    assert all((r.refers_to is None) == (r.record_type == "response") for r in rows)


def test_rows_without_an_id_stay_in_filtering_stages(spark):
    rng = random.Random(2)
    item = invented_text(rng, 40)
    docs = spark.createDataFrame([(1, item), (None, item), (2, "clean words only"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.doc_id or 0 for r in drop_contaminated(docs, benchmark).collect()) == [0, 2, 3]
    rejects_all = Field(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, -5.0)
    assert [r.doc_id for r in drop_low_quality(docs, rejects_all).collect()] == [None]


def test_benchmark_passages_match_brute_force(spark):
    """Every item of enough words is found exactly in the documents that it was copied into, whatever surrounds it."""
    rng = random.Random(11)
    items = [invented_text(rng, rng.randint(8, 70)) for _ in range(30)]
    texts = []
    for i in range(60):
        inside = rng.sample(items, rng.choice([0, 0, 1, 2]))
        texts.append("\n".join(x for part in inside for x in (invented_text(rng, rng.randint(0, 60)), part)) + " " + invented_text(rng, rng.randint(1, 80)))
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if f" {item} " in f" {' '.join(text.split())} "}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = benchmark_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert len(expected) > 20 and {(r.doc_id, r.item_id) for r in got} == expected


def test_line_probabilities_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    field = Field(rng.normal(size=FEATURES), rng.normal(size=(2, 2)))
    features, bounds = rng.normal(size=(9, FEATURES)), np.array([0, 4, 4, 5, 9])
    bad, pairs = field.marginals(features, bounds)
    expected_bad, expected_pairs = np.zeros(9), np.zeros((2, 2))
    for first, end in zip(bounds, bounds[1:]):
        total, lines, between = 0.0, np.zeros(end - first), np.zeros((2, 2))
        for labels in product((0, 1), repeat=end - first):
            score = sum(features[first + i] @ field.weights for i, label in enumerate(labels) if label)
            weight = math.exp(score + sum(field.pairs[p] for p in zip(labels, labels[1:])))
            total += weight
            lines += weight * np.array(labels)
            for p in zip(labels, labels[1:]):
                between[p] += weight
        if end > first:
            expected_bad[first:end] = lines / total
            expected_pairs += between / total
    assert np.allclose(bad, expected_bad) and np.allclose(pairs, expected_pairs)


@pytest.mark.parametrize("good, others, draws", [(5, 7, 4), (3, 30, 20), (50, 50, 10)])
def test_counts_dealt_to_a_shard_are_as_likely_as_in_a_uniform_shuffle(good, others, draws):
    rng = np.random.default_rng(3)
    n = 20_000
    seen = np.bincount([hypergeometric(rng, good, others, draws) for _ in range(n)], minlength=draws + 1)
    for k, count in enumerate(seen):
        chance = math.comb(good, k) * math.comb(others, draws - k) / math.comb(good + others, draws) if draws - k <= others else 0.0
        assert abs(count - n * chance) <= 5 * math.sqrt(n * chance * (1 - chance)) + (chance > 0)


def test_a_mixture_keeps_its_budget_and_weights(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), f"s{i % 3}") for i in range(3000)], "doc_id long, text string, source string")
    mixed = jobs.mix_sources(docs, ["source"], 0.4, {("s0",): 2.0}, epochs=1).where("copies > 0").groupBy("source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("n"))
    got = {r.source: r.n for r in mixed.collect()}
    budget = 0.4 * sum(1 + i % 9 for i in range(3000))
    assert all(abs(got[s] - budget * w / 4) <= 9 for s, w in (("s0", 2), ("s1", 1), ("s2", 1)))
