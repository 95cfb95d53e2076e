"""Web archives (WARC): writing pages as records and reading them back safely.

A record starts with a version line, but so may a piece of any payload.  The reader
therefore takes each version line as a candidate only and works out where the record
after it would have to start.  Candidates that follow each other form runs within a task;
pointer jumping from the start of the file over the ends of these runs then tells which
candidates are real.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import saved

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:x-page:"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32: every 10 hexadecimal digits are 8 digits of base 32."""
    digest = F.sha1(data)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)])
    return F.translate(F.upper(digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", compression: str = "gzip") -> None:
    """Write one record for each page to a new folder of archives.

    Of pages with equal payloads the one with the largest id is written as a response, the
    others as revisits that refer to it and hold no payload.  A null payload counts as
    empty, a null URL is left out; control characters in URLs are dropped.  Rows with a
    null id are responses without an id.  Rows that repeat an id are records of their own.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20]", "").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload").cast("binary"))).withColumn("bytes", F.octet_length("payload"))
    groups = saved(rows.where("id IS NOT NULL").groupBy("digest").agg(F.max("id").alias("first"), F.min("id").alias("other")).where("first <> other").drop("other"), "groups")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))

    def uri(page: Column) -> Column:
        return F.concat(F.lit(f"<{PAGE_URN}"), page.cast("string"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    fields = F.concat_ws(
        "\r\n",
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(uri(F.col("id")), F.lit(f"<{PAGE_URN}>"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri(F.col("first")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))),
    )
    record = F.concat(F.lit(VERSION), fields, F.lit(END), http, F.when(revisit, "").otherwise(F.col("payload")))
    rows.join(groups, "digest", "left").select(record.alias("value")).write.option("lineSep", END).option("compression", compression).text(path)


def _parsed(head: bytes) -> dict[bytes, bytes]:
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _number(value: bytes | None) -> int | None:
    return int(value) if value and value.isdigit() else None


def record_facts(content: bytes) -> dict:
    """What a record says, from the bytes after its version line; ``length`` is None where no record starts."""
    head, found, block = content.partition(END.encode())
    fields = _parsed(head)
    size = _number(fields.get(b"content-length"))
    if not found or size is None or b"warc-type" not in fields:
        return {"length": None}
    http_head, _, payload = block[:size].partition(END.encode())
    kind = fields[b"warc-type"].decode("latin-1")
    digest, count = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    if kind == "revisit":  # the payload is in another record; the headers still describe it
        digest = fields.get(b"warc-payload-digest", b"").decode("latin-1").removeprefix("sha1:")
        count = _number(_parsed(http_head).get(b"content-length")) or 0
    text = {k: fields[k].decode("utf-8", "replace").strip("<>") if k in fields else None for k in (b"warc-record-id", b"warc-target-uri", b"warc-refers-to")}
    return {
        "length": len(VERSION) + len(head) + 2 * len(END) + size, "record_type": kind, "record_id": text[b"warc-record-id"],
        "url": text[b"warc-target-uri"], "refers_to": text[b"warc-refers-to"], "payload_digest": digest, "payload_bytes": count,
    }


FACTS = "record_type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long"
CANDIDATES = f"file string, part long, at long, size long, next long, run long, {FACTS}"


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each version line: where it is in its part of the file, and where the next record would start."""
    schema = pa.schema([("file", pa.string()), ("part", pa.int64()), ("at", pa.int64()), ("size", pa.int64()), ("next", pa.int64()), ("run", pa.int64()),
                        *((f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in FACTS.split(", "))])
    here, at, run, expected = None, 0, 0, None
    for batch in batches:
        rows = []
        for file, part, value in zip(*(c.to_pylist() for c in batch.columns)):
            if here != (file, part):
                here, at, run, expected = (file, part), 0, 0, None
                if part == 0:  # what comes before the first version line
                    at = run = len(value)
                    rows.append({"file": file, "part": part, "at": -1, "size": len(value)})
                    continue
            facts = record_facts(value)
            size, length = len(VERSION) + len(value), facts.pop("length")
            if at != expected:
                run = at
            expected = None if length is None else at + length
            rows.append({"file": file, "part": part, "at": at, "size": size, "next": expected, "run": run, **facts})
            at += size
        yield pa.RecordBatch.from_pylist(rows, schema)


def _contents(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", VERSION).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("value"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder that are reachable from the start of their file.

    Columns: ``record_type``, ``record_id``, ``url``, ``refers_to``, ``payload_digest`` (bare SHA-1 in
    base32) and ``payload_bytes``; those of a revisit describe the payload that it refers to.
    Reading a file ends at damage, since no record after it is reachable.  Uncompressed
    archives are read by many tasks each.
    """
    found = saved(_contents(spark, path).mapInArrow(_candidates, CANDIDATES), "candidates")
    parts = found.groupBy("file", "part").agg(F.sum("size").alias("bytes"))
    start = F.sum("bytes").over(Window.partitionBy("file").orderBy("part")) - F.col("bytes")
    moved = [(F.col(c) + F.col("start")).alias(c) for c in ("at", "next", "run")]
    found = found.where("at >= 0").join(parts.withColumn("start", start).drop("bytes"), ["file", "part"]).select("file", *moved, "size", *[f.split()[0] for f in FACTS.split(", ")])

    # each run leads to a place in another run; double the steps until the end of every file is reached
    ends = found.groupBy("file", "run").agg(F.max(F.struct("at", "next"))["next"].alias("entry"))
    places = found.select("file", F.col("at").alias("entry"), F.col("run").alias("to"))
    hops = saved(ends.join(places, ["file", "entry"]).select("file", "run", "to", "entry"), "hops")
    first = found.groupBy("file").agg(F.min("at").alias("entry"))
    reached = saved(first.join(places, ["file", "entry"]).select("file", F.col("to").alias("run"), "entry"), "reached")
    while not hops.isEmpty():
        ahead = reached.join(hops.withColumnRenamed("entry", "next_entry"), ["file", "run"]).select("file", F.col("to").alias("run"), F.col("next_entry").alias("entry"))
        reached = saved(reached.union(ahead), "reached")
        second = hops.select("file", F.col("run").alias("to"), F.col("to").alias("to_2"), F.col("entry").alias("entry_2"))
        hops = saved(hops.join(second, ["file", "to"]).select("file", "run", F.col("to_2").alias("to"), F.col("entry_2").alias("entry")), "hops")
    real = found.join(reached, ["file", "run"]).where("at >= entry")

    # payloads that hold a version line were cut there; put them together again
    whole = real.where(F.col("next") <= F.col("at") + F.col("size"))
    cut = saved(real.where(F.col("next") > F.col("at") + F.col("size")).select("file", F.col("at").alias("owner"), "next"), "cut")
    facts = [f.split()[0] for f in FACTS.split(", ")]
    if cut.isEmpty():
        return whole.select(*facts)
    pieces = _pieces(spark, path, cut)
    joined = pieces.groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("values"))
    return whole.select(*facts).union(joined.select("values").mapInArrow(_rejoined, FACTS))


def _pieces(spark: SparkSession, path: str, cut: DataFrame) -> DataFrame:
    """The contents between version lines that belong to the records in ``cut``."""
    located = _contents(spark, path).mapInArrow(_located, "file string, part long, at long, size long, value binary")
    parts = located.groupBy("file", "part").agg(F.sum("size").alias("bytes"))
    start = F.sum("bytes").over(Window.partitionBy("file").orderBy("part")) - F.col("bytes")
    placed = located.where("at >= 0").join(parts.withColumn("start", start).drop("bytes"), ["file", "part"]).withColumn("at", F.col("at") + F.col("start"))
    return placed.join(cut, "file").where((F.col("at") >= F.col("owner")) & (F.col("at") < F.col("next"))).select("file", "owner", "at", "value")


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    here, at = None, 0
    for batch in batches:
        places, sizes = [], []
        for file, part, value in zip(*(c.to_pylist() for c in batch.columns)):
            head = here != (file, part) and part == 0
            if here != (file, part):
                here, at = (file, part), 0
            places.append(-1 if head else at)
            sizes.append(len(value) + (0 if head else len(VERSION)))
            at += sizes[-1]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), batch.column(2)], ["file", "part", "at", "size", "value"])


def _rejoined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in FACTS.split(", ")])
    for batch in batches:
        rows = [record_facts(VERSION.encode().join(values)) for values in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_pylist([{k: v for k, v in row.items() if k != "length"} for row in rows], schema)
