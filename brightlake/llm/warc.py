"""Writing pages to WARC archives, and reading archives back.

A payload is written in chunks, as one record and, if it is oversized,
continuation records.  The reader turns an archive into a table of record
identifier, chunk number and bytes, and digests each payload chunk by chunk,
so that no task ever holds a whole oversized record.  Both directions use
Spark's own text files with the archive's separators, so archives can lie
wherever Spark can read and are split between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.staging import staged
from brightlake.session import run_folder
from brightlake.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload in one record.
CHUNK_BYTES = 1 << 20
#: Shorter payloads are always stored, as a reference would take as much room.
LEAST_REVISIT_BYTES = 100


def _chunks(payload: Column, chunk_bytes: int) -> Column:
    """The payload's bytes in pieces of bounded size, cut inside any text that looks like a record's first line."""
    parts = F.when(payload.contains(VERSION), F.split(payload, "(?<=WARC)(?=/1\\.1\r\n)")).otherwise(F.array(payload))
    return F.flatten(F.transform(parts, lambda part: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length(part) - 1, F.lit(0)) / chunk_bytes).cast("int")),
        lambda i: F.substring(part.cast("binary"), i * chunk_bytes + 1, F.lit(chunk_bytes)))))


def _line(name: str, value: Column) -> Column:
    clean = F.regexp_replace(value.cast("string"), "[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archive(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write ``records(record_id, uri, payload)`` to WARC files below ``path``.

    Of records with equal payloads the one with the smallest ``record_id``
    keeps the payload and the others refer to it; short payloads are always
    kept.  Null payloads are empty.  Repeated rows are written each for itself.
    """
    rows = (records.select("record_id", "uri", F.coalesce("payload", F.lit("")).alias("payload"))
            .withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}))
    shared = staged(rows.where(F.col("size") >= LEAST_REVISIT_BYTES).select("digest", "record_id").groupBy("digest")
                    .agg(F.min("record_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-shared")
    known = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("record_id") != F.col("kept_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(BLANK))
    parts = known.select("record_id", "uri", "digest", "size", "kept_id", revisit.alias("revisit"), http.alias("http"), F.uuid().alias("key"),
                         F.when(revisit, F.array(F.lit("").cast("binary"))).otherwise(_chunks(F.col("payload"), chunk_bytes)).alias("chunks"))
    parts = parts.select("*", F.size("chunks").alias("segments"), F.posexplode("chunks").alias("at", "chunk")).drop("chunks")
    first = F.col("at") == 0
    block = F.concat(F.when(first, F.col("http")).otherwise("").cast("binary"), "chunk")
    head = F.concat(
        F.lit(VERSION), _line("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        F.lit("WARC-Record-ID: <urn:uuid:"), F.when(first, F.col("key")).otherwise(F.uuid()), F.lit(">\r\n"),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), _line("Source-Record", F.col("record_id")),
        F.when(F.col("revisit"), F.concat(_line("WARC-Profile", F.lit(SAME_PAYLOAD)), _line("Refers-To-Source-Record", F.col("kept_id")))).otherwise(""),
        F.when(F.col("segments") > 1, F.concat(
            _line("WARC-Segment-Number", F.col("at") + 1), F.when(first, "").otherwise(F.concat(F.lit("WARC-Segment-Origin-ID: <urn:uuid:"), "key", F.lit(">\r\n"))),
            F.when(F.col("at") + 1 == F.col("segments"), _line("WARC-Segment-Total-Length", F.octet_length("http") + F.col("size"))).otherwise(""))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), _line("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    parts.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", BLANK).text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archive as ``(key, chunk_no, last, chunk, head)``: one row for each record of one chunk of payload.

    ``head`` is a map of the record's header lines.  A record whose length is
    not the one it states raises an error.
    """
    whole = spark.read.option("lineSep", VERSION).text(path).where("value != ''")
    lines = F.substring_index("value", BLANK, 1)
    head = F.str_to_map(lines, F.lit("\r\n"), F.lit(": "))
    size = F.col("head")["Content-Length"].cast("int")
    body = F.substring(F.col("value").cast("binary"), F.octet_length(lines) + 5, size)
    number = F.coalesce(F.col("head")["WARC-Segment-Number"].cast("int"), F.lit(1))
    origin = F.coalesce(F.col("head")["WARC-Segment-Origin-ID"], F.col("head")["WARC-Record-ID"])
    records = whole.withColumn("head", head).select("head", origin.alias("key"), number.alias("chunk_no"), F.when(
        F.octet_length(body) == size, body).otherwise(F.raise_error(F.lit("truncated WARC record"))).alias("body"))
    http = F.octet_length(F.substring_index(F.col("body").cast("string"), BLANK, 1)) + 4
    last = F.col("head")["WARC-Segment-Number"].isNull() | F.col("head")["WARC-Segment-Total-Length"].isNotNull()
    return records.select("key", "chunk_no", last.alias("last"), F.when(F.col("chunk_no") > 1, F.col("body")).otherwise(
        F.substring("body", http + 1, F.octet_length("body"))).alias("chunk"), "head",
        F.when(F.col("chunk_no") == 1, F.regexp_extract(F.substring_index(F.col("body").cast("string"), BLANK, 1), "Content-Length: (\\d+)", 1)
               .cast("long")).alias("stated_bytes"))


def digest_chunks(chunks: DataFrame) -> DataFrame:
    """``(key, payload_bytes, payload_digest)`` of ``chunks(key, chunk_no, last, chunk)``.

    Payloads of one chunk are digested where they are.  The chunks of others
    are sorted and streamed through one running digest for each record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, size = hashlib.sha256(), 0
        for batch in batches:
            done = []
            for key, last, chunk in zip(*(batch.column(i) for i in range(3))):
                data = chunk.as_buffer()
                running.update(data)
                size += data.size
                if last.as_py():
                    done.append((key.as_py(), size, running.hexdigest()))
                    running, size = hashlib.sha256(), 0
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))],
                                             ["key", "payload_bytes", "payload_digest"])

    alone = (F.col("chunk_no") == 1) & F.col("last")
    single = chunks.where(alone).select("key", F.octet_length("chunk").cast("long").alias("payload_bytes"), F.sha2("chunk", 256).alias("payload_digest"))
    several = (chunks.where(~alone).select("key", "last", "chunk", "chunk_no").repartition("key").sortWithinPartitions("key", "chunk_no")
               .select("key", "last", "chunk").mapInArrow(run, "key string, payload_bytes long, payload_digest string"))
    return single.unionByName(several)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, uri, payload_bytes, payload_digest, record_type, refers_to)`` for each record written.

    Responses are measured from their chunks; revisits state the size and
    digest of the payload that they refer to.
    """
    chunks = read_chunks(spark, path)
    head = F.col("head")
    told = chunks.where("chunk_no = 1").select(
        "key", head["Source-Record"].alias("record_id"), head["WARC-Target-URI"].alias("uri"), head["WARC-Type"].alias("record_type"),
        head["Refers-To-Source-Record"].alias("refers_to"), "stated_bytes", F.substring_index(head["WARC-Payload-Digest"], ":", -1).alias("stated_digest"))
    found = digest_chunks(chunks.where(head["WARC-Type"] != "revisit").select("key", "chunk_no", "last", "chunk"))
    return told.join(found, "key", "left").select(
        "record_id", "uri", F.coalesce("payload_bytes", "stated_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "stated_digest").alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to an archive and report what the archive holds."""
    pages = read_table(spark, root, "pages")
    path = run_folder(spark, "warc")
    write_archive(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path)
    return read_archive(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
