"""WARC archives of captured pages, and their assembly into one row per capture.

Each capture is written as a request, a response or revisit, and a metadata
record that name one another through WARC-Concurrent-To. Equal payloads are
stored once: the capture with the largest id holds the response and the others
revisit it. Reading joins the records of a capture back through those
identifiers into one nested row.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso.llm.common import prepare
from gesso.session import run_dir

END = "\r\n"
RECORD = ("type string, record_id string, concurrent_to string, refers_to string, "
          "target_uri string, payload_bytes bigint, payload_digest string")
ARROW_RECORD = pa.schema([(x.split()[0], pa.int64() if x.endswith("bigint") else pa.string())
                          for x in RECORD.split(", ")])


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a string's UTF-8 bytes: eight letters for every 40 bits."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, fields: list[tuple[str, Column]], block: Column) -> Column:
    """The text of one record without its final blank lines; fields that are null are left out."""
    lines = [F.lit(f"WARC/1.1{END}WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind]
    for name, value in [*fields, ("Content-Length", F.octet_length(block).cast("string"))]:
        lines.append(F.coalesce(F.concat(F.lit(f"{END}{name}: "), value), F.lit("")))
    return F.concat(*lines, F.lit(END + END), block)


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
               page_id: str = "page_id", url: str = "url", html: str = "html",
               records_per_file: int = 8000) -> None:
    """Write every page as a capture to gzipped archives below ``path``.

    A null page has an empty payload. Ids must be unique, and a page without one
    fails with its address; ``date`` is the capture time of the records.
    """
    missing = F.raise_error(F.concat(F.lit("a page has no id: "), F.coalesce(url, F.lit("no address"))))
    own = pages.select(F.coalesce(page_id, missing).alias("id"), F.col(url).alias("url"),
                       F.coalesce(html, F.lit("")).alias("payload"))
    digests = own.select("id", base32_sha1(F.col("payload")).alias("digest"))
    # Only ids and digests meet here, so many copies of one payload stay small.
    first = digests.groupBy("digest").agg(F.max("id").alias("original"))
    roles = digests.join(first, "digest")
    name = lambda kind, id_: F.concat(F.lit(f"<urn:capture:{kind}:"), id_.cast("string"), F.lit(">"))
    again = F.col("id") != F.col("original")
    target = F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.concat(F.lit("urn:page:"), "id"))
    shared = [("WARC-Target-URI", target), ("WARC-Date", F.lit(date))]
    to = [("WARC-Concurrent-To", name("response", F.col("id")))]
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                          "Content-Length: "), F.octet_length("payload").cast("string"),
                    F.lit(END + END))
    request = _record("request", [
        ("WARC-Record-ID", name("request", F.col("id"))), *to, *shared,
        ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{END + END}")))
    response = _record(F.when(again, "revisit").otherwise("response"), [
        ("WARC-Record-ID", name("response", F.col("id"))), *shared,
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/"
                                       "identical-payload-digest")),
        ("WARC-Refers-To", F.when(again, name("response", F.col("original")))),
        ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.concat(http, F.when(again, "").otherwise(F.col("payload"))))
    metadata = _record("metadata", [
        ("WARC-Record-ID", name("metadata", F.col("id"))), *to, *shared,
        ("Content-Type", F.lit("application/warc-fields"))], F.lit(f"hopsFromSeed: 0{END}"))
    between = F.lit(END + END)
    (own.join(roles, "id").select(F.concat(request, between, response, between, metadata))
     .write.option("lineSep", END + END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one gzipped archive: header fields in lower case, and the block."""
    rest = b""
    while data:  # an archive may have one compressed member or one for each record
        member = zlib.decompressobj(31)
        rest += member.decompress(data)
        data = member.unused_data
    at = 0
    while at < len(rest):
        end = rest.index(b"\r\n\r\n", at)
        version, *lines = rest[at:end].decode().split(END)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(fields["content-length"])
        if rest[at:at + 4] != b"\r\n\r\n":
            raise ValueError(f"the record before byte {at} has another length than it states")
        fields["warc-type"] = fields["warc-type"].strip()
        yield fields, rest[end + 4:at]
        at += 4


def _row(fields: dict[str, str], block: bytes) -> dict:
    kind, size, digest = fields["warc-type"], None, None
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response":
            size = len(payload)
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{fields['warc-record-id']} has another payload than it states")
        else:  # the stored HTTP header tells the size of the payload that is stored elsewhere
            size = next(int(x[15:]) for x in head.split(b"\r\n")
                        if x.lower().startswith(b"content-length:"))
    return {"type": kind, "record_id": fields["warc-record-id"],
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below a folder, payloads checked against their digests."""
    prepare(spark)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                yield pa.RecordBatch.from_pylist([_row(*x) for x in parse_records(data.as_py())],
                                                 schema=ARROW_RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: (capture_id, response, request, metadata).

    Requests and metadata name the record they are concurrent to; that record
    names itself. Of several of one kind the one with the smallest id is taken,
    and a missing one is null.
    """
    row = F.struct("record_id", *(x.split()[0] for x in RECORD.split(", ") if "record_id" not in x))
    kind = lambda *names: F.min(F.when(F.col("type").isin(*names), row))
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(kind("response", "revisit").alias("response"), kind("request").alias("request"),
                 kind("metadata").alias("metadata")))


def archive_pages_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages to WARC archives, read these back and report every capture."""
    path = path or run_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    id_of = lambda name: F.regexp_extract(name, r":(-?\d+)>$", 1)
    return assemble_captures(read_warc(spark, path)).select(
        id_of("capture_id").cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", F.col("response.type").alias("record_type"),
        F.when(F.col("response.refers_to").isNotNull(), id_of("response.refers_to")).cast("long")
        .alias("refers_to"))
