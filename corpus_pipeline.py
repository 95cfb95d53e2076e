"""The corpus pipeline: from raw documents to shards that are ready for training.

``STAGES`` lists its steps in order.  Each takes the session, the documents that the step
before it kept and the folder of tables, and returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.decontaminate import drop_contaminated
from sluice.llm.jobs import LANGUAGE_WEIGHTS, training_labels, with_domain
from sluice.llm.mixing import mix_sources
from sluice.llm.near_dedup import drop_near_duplicates
from sluice.llm.quality import drop_low_quality, train_quality
from sluice.llm.sharding import shuffle_into_shards
from sluice.llm.storage import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_low_quality(docs, train_quality(labelled, training_labels(spark, sf_dir)))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take nine tenths of the tokens in the target mixture, each document at most once."""
    mixed = mix_sources(with_domain(docs), ["domain", "lang", "source"], 0.9, LANGUAGE_WEIGHTS, epochs=1)
    return mixed.where("copies > 0").select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents at random into 24 shards of equal size."""
    return shuffle_into_shards(docs, 24)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
