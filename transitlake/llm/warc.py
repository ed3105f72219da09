"""Web archives: writing pages as WARC records and reading archives as tables of payload chunks.

Spark's text writer produces the archives: each row is one record, and the row
separator is the pair of line ends that closes a WARC record. The writer's commit
keeps the files of lost or repeated tasks out of the archive folder.

The reader never holds a whole record. It streams payloads in chunks and gives
each chunk a row with the record's id, the chunk's number, and the size and digest
of the payload up to there; the last chunk of a record thus carries its totals.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import Workspace, small_enough
from transitlake.sources.tables import read_table

#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 1000
CHUNK_BYTES = 1 << 20
END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
    ("chunk", pa.int64()), ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()),
    ("last", pa.bool_()), ("full_bytes", pa.int64()), ("full_digest", pa.string()),
])
CHUNKS_DDL = ("record_id string, record_type string, refers_to string, target_uri string, chunk long, data binary, "
              "bytes_so_far long, digest_so_far string, last boolean, full_bytes long, full_digest string")


def write_archives(pages: DataFrame, folder: str, work: Workspace, id_col: str, url_col: str, payload_col: str) -> None:
    """Write one WARC record per row of ``pages`` to new archive files in ``folder``.

    Among rows with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the
    one with the largest id is a response record and the others are revisit
    records that refer to it. A null payload is written as an empty one, a null
    url is left out, and line ends in a url become spaces.
    """
    rows = pages.select(
        F.coalesce(F.url_encode(pages[id_col].cast("string")), F.lit("")).alias("key"), pages[id_col].alias("id"),
        F.regexp_replace(pages[url_col], r"[\r\n]+", " ").alias("url"), F.coalesce(pages[payload_col], F.lit("")).alias("payload"),
    ).withColumns({"bytes": F.octet_length("payload"), "digest": F.sha1(F.col("payload"))})
    shared = rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("id").alias("first_id"), F.max_by("key", "id").alias("first_key"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = small_enough(work.store(shared, "shared-payloads"))
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("id"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(END))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), line("Content-Type", F.lit("text/html; charset=utf-8")),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit(END))
    block = F.concat(F.col("http"), F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.col("key"), F.lit(">")),
        line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")), line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(line("WARC-Refers-To", F.lit("<urn:page:"), F.col("first_key"), F.lit(">")),
                                          line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit(END), F.col("block"),
    )
    joined = rows.join(shared, (rows["digest"] == shared["digest"]) & (rows["bytes"] >= LEAST_SHARED_BYTES), "left").drop(shared["digest"])
    joined = joined.withColumn("revisit", revisit).withColumn("http", http).withColumn("block", block)
    joined.select(record.alias("value")).write.option("lineSep", END + END).text(folder)


def fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the next empty line, names in lower case, and the number of bytes read."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip(b"\r\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found, size


def record_chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of :func:`read_archives` for all records of one archive."""
    while first := stream.readline():
        if not first.strip():
            continue  # the empty lines after a record
        if not first.startswith(b"WARC/"):
            raise ValueError(f"a WARC record starts with {first[:40]!r}")
        warc, _ = fields(stream)
        left, http = int(warc["content-length"]), {}
        if warc.get("content-type", "").startswith("application/http"):
            http, header_bytes = fields(stream)  # the status line counts as a field without a value
            left -= header_bytes
        digest, size, chunk = hashlib.sha1(), 0, 0
        head = [warc.get("warc-record-id"), warc.get("warc-type"), warc.get("warc-refers-to"), warc.get("warc-target-uri")]
        declared = warc.get("warc-payload-digest", "").partition(":")[2] or None
        while True:
            data = stream.read(min(chunk_bytes, left))
            digest.update(data)
            left -= len(data)
            size, last = size + len(data), left <= 0
            if not data and not last:
                raise EOFError(f"{head[0]} ends too early")
            yield *head, chunk, data, size, digest.hexdigest(), last, int(http.get("content-length", size)), declared
            chunk += 1
            if last:
                break


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the archives in ``folder`` as rows of payload chunks.

    ``bytes_so_far`` and ``digest_so_far`` (SHA-1, hex) cover the payload up to
    and including the chunk. ``full_bytes`` and ``full_digest`` are what the
    record declares for the full payload, which a revisit record does not hold.
    An empty payload is one empty chunk.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
                with system.open_input_stream(name) as source:
                    rows, held = [], 0
                    for row in record_chunks(io.BufferedReader(source, 1 << 20), chunk_bytes):
                        rows.append(row)
                        held += len(row[5])
                        if held >= 4 * chunk_bytes or len(rows) >= 2000:
                            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), CHUNKS)], schema=CHUNKS)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), CHUNKS)], schema=CHUNKS)

    return files.mapInArrow(run, CHUNKS_DDL)


def archived_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write ``pages`` to WARC archives, read them back, and return what the archives say of each page.

    One row per input row: the id, ``payload_bytes`` and ``payload_digest`` of the
    full payload, ``record_type``, and ``refers_to``, the id of the response
    record that holds a revisit's payload. A null id comes back as null.
    """
    spark = pages.sparkSession
    work = Workspace(spark, "web-archive")
    write_archives(pages, folder := work.path("archives"), work, id_col, url_col, payload_col)
    kind = pages.schema[id_col].dataType
    page = lambda name: F.nullif(F.url_decode(F.regexp_extract(name, "<urn:page:(.*)>", 1)), F.lit("")).cast(kind)
    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, folder).where("last").select(
        page("record_id").alias(id_col), F.when(revisit, F.col("full_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("full_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """WARC round trip of all pages in ``folder``."""
    return archived_pages(read_table(spark, folder, "pages"))
