"""Write pages to WARC files in which a payload that occurs several times is stored once.

The headers of all records are shuffled by the digest of their payload. Of records with equal payloads one
keeps it, as a `response`; the others become `revisit` records that refer to it and have no payload. All
records get fresh headers. The archives are gzip files in which each record is a member of its own, as the
format recommends, written by Spark's text writer, so that only finished tasks leave files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An empty gzip member. Its last byte is 0, which the text writer adds as the end of each line.
_EMPTY_MEMBER = zlib.compressobj(6, zlib.DEFLATED, 31).flush()
#: A reader takes a whole file at a time.
RECORDS_PER_FILE = 10_000
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
HEADERS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def _record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def payload_digest(payload):
    """SHA-1 of a binary column in base 32 (upper case), as WARC headers have it."""
    digits = F.sha1(payload)
    parts = [F.translate(F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0"), *_BASE32)
             for k in range(4)]
    return F.concat(*parts)


def resolve_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Headers (page_id, payload_digest, payload_bytes) with record_type and refers_to.

    Of records with equal payloads of at least `least_bytes`, the one with the largest page_id is the response
    that the others revisit. Rows repeated with that id are all responses.
    """
    same = ["payload_digest", "payload_bytes"]
    originals = (records.where(F.col("payload_bytes") >= least_bytes).groupBy(*same)
                 .agg(F.max("page_id").alias("original")))
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return (records.join(originals, same, "left")
            .select(*records.columns, F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("original")).alias("refers_to")))


def _member(page: dict) -> bytes:
    """One record as a gzip member, without the 0 byte that ends it."""
    payload = page["payload"] or b""
    revisit = page["record_type"] == "revisit"
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    lines = ["WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: {_record_id(page['page_id'])}",
             f"WARC-Date: {page['date']}", f"WARC-Payload-Digest: sha1:{page['payload_digest']}"]
    if page["page_id"] is not None:
        lines.append(f"X-Page-ID: {page['page_id']}")
    if page["url"]:
        lines.append("WARC-Target-URI: " + page["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        lines += [f"WARC-Refers-To: {_record_id(page['refers_to'])}", f"X-Refers-To-Page-ID: {page['refers_to']}",
                  f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()
    return (member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1]


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            members = [_member(page) for page in batch.slice(first, 256).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["record"])


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write the pages (page_id, url, payload) as archives in the new folder `path`.

    Null payloads count as empty. `date` is the time of the records, such as 2024-05-01T00:00:00Z.
    """
    payload = F.coalesce("payload", F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), payload_digest(payload).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    # Only headers are shuffled by digest; a hot payload adds one row for each task to its group.
    revisits = resolve_revisits(pages.drop("payload", "url"), least_bytes).where("record_type = 'revisit'")
    named = revisits.select("page_id", "payload_digest", "record_type", "refers_to").distinct()
    records = (pages.join(named, ["page_id", "payload_digest"], "left")
               .withColumns({"record_type": F.coalesce("record_type", F.lit("response")), "date": F.lit(date)}))
    members = records.mapInArrow(_members, "record binary")
    members.select(F.col("record").cast("string")).write.options(
        lineSep="\0", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def read_records(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a gzip archive."""
    text, at, unpacker = bytearray(), 0, zlib.decompressobj(31)
    while at < len(raw):
        part = raw[at : at + (1 << 16)]
        text += unpacker.decompress(part)
        at += len(part)
        if unpacker.eof:
            at -= len(unpacker.unused_data)
            unpacker = zlib.decompressobj(31)
        while (end := text.find(b"\r\n\r\n")) >= 0:
            lines = text[:end].decode("utf-8", "replace").split("\r\n")
            headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
            size = int(headers["content-length"])
            if len(text) < end + 8 + size:
                break
            yield headers, bytes(text[end + 4 : end + 4 + size])
            del text[: end + 8 + size]
    if text:
        raise ValueError(f"the archive ends within a record: {bytes(text[:60])!r}")


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
            "payload_digest": pa.string(), "payload_bytes": pa.int64()}
    for batch in batches:
        for content in batch.column("content"):
            out = []
            for headers, block in read_records(content.as_py()):
                revisit = headers["warc-type"] == "revisit"
                payload = block.partition(b"\r\n\r\n")[2]
                digest = headers["warc-payload-digest"].removeprefix("sha1:") if revisit \
                    else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                number = {k: int(headers[n]) if n in headers else None
                          for k, n in (("page_id", "x-page-id"), ("refers_to", "x-refers-to-page-id"))}
                out.append(number | {"url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
                                     "payload_digest": digest, "payload_bytes": None if revisit else len(payload)})
            yield pa.RecordBatch.from_pylist(out, pa.schema(list(kind.items())))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: page_id, url, record_type, refers_to, payload_digest, payload_bytes.

    A response's digest is computed from its payload; a revisit takes the length from the response it
    refers to.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_headers, HEADERS)
    sizes = (records.where("record_type = 'response'").groupBy("page_id", "payload_digest")
             .agg(F.max("payload_bytes").alias("original_bytes")).withColumnRenamed("page_id", "refers_to"))
    return (records.join(sizes, ["refers_to", "payload_digest"], "left")
            .select("page_id", "url", "record_type", "refers_to", "payload_digest",
                    F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all `pages`, read the archives back, and list their records."""
    path = work_dir(spark, "archives")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path,
                   "2024-01-01T00:00:00Z")
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
