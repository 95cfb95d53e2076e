"""The corpus jobs: each applies an operator to the tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontaminate import benchmark_passages
from sluice.llm.exact_dedup import exact_duplicates
from sluice.llm.html_text import main_text
from sluice.llm.licenses import license_notices
from sluice.llm.line_dedup import drop_repeated_lines
from sluice.llm.mixing import mix_sources
from sluice.llm.near_dedup import near_duplicates
from sluice.llm.quality import quality_scores, train_quality
from sluice.llm.sharding import shuffle_into_shards
from sluice.llm.toxicity import toxicity_scores
from sluice.llm.warc import PAGE_URN, read_warc, write_warc
from sluice.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that classifiers may learn from."""
    return _table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for its group of equal texts."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near-duplicates, on sets of four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=4)


def shuffled_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt at random into 24 shards whose row counts differ by one at most; size and CRC are those of the dealt texts."""
    dealt = shuffle_into_shards(_table(spark, tables_dir, "documents"), 24)
    data = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select(
        "doc_id", (F.length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the item and the similarity."""
    return benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    return _judged(toxicity_scores(_table(spark, tables_dir, "documents"), training_labels(spark, tables_dir)), 0.5)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents")
    return _judged(quality_scores(docs, train_quality(docs, training_labels(spark, tables_dir))), 0.3)


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in newly written web archives describes it."""
    path = new_run_dir(spark, "archives")
    write_warc(_table(spark, tables_dir, "pages"), path)

    def page(uri: str) -> Column:
        return F.try_to_number(F.substring_index(F.col(uri), PAGE_URN, -1), F.lit("S9999999999999999999")).cast("long")

    return read_warc(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a licence notice, with the licence."""
    return license_notices(_table(spark, tables_dir, "documents"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text(_table(spark, tables_dir, "pages"))


#: Children of each node share evenly, except that English gets as much as three other languages.
LANGUAGE_WEIGHTS = {("src", "en"): 3.0}


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``domain``: the name of the source without its number."""
    return docs.withColumn("domain", F.regexp_extract("source", r"^\D*", 0))


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mixture of as many tokens as the corpus has, by domain, language and source."""
    docs = with_domain(_table(spark, tables_dir, "documents"))
    return mix_sources(docs, ["domain", "lang", "source"], 1.0, LANGUAGE_WEIGHTS).select("doc_id", "domain", "lang", "source", "tokens", "copies")


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and the digest of what stays."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
