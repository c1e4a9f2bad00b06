"""Deduplicated web archives: WARC files in which repeated payloads are revisit records.

Headers alone are shuffled by payload digest to find each payload's first record.
Archives are written by Spark's text writer: a record ends with two line breaks, which
is the writer's line separator, and every file is compressed as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
_BASE32_HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as archives state it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)]
    return F.translate(F.concat(*parts), _BASE32_HEX, _BASE32)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                     payload_col: str = "html") -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` for each page.

    Of pages with equal payloads of at least ``min_bytes`` bytes, ``refers_to`` names the one
    with the smallest id on all others, and is null on itself and on all other pages. Null
    payloads are empty. Ids must not be null.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         payload.alias("payload"), sha1_base32(payload.cast("binary")).alias("digest"))
    heads = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    first = heads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = heads.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write resolved pages as gzip-compressed WARC 1.1 files below ``path``, with fresh headers."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("payload"), F.lit(END * 2))
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(
            F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"),
            F.lit(f">{END}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    ]
    (records.select(F.concat(F.concat_ws(END, *lines), F.lit(END * 2), body).alias("value"))
     .write.option("lineSep", END * 2).option("compression", "gzip").text(path))


def _records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and block of each record of an uncompressed archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(re.findall(r"^([^:\r\n]+): ?([^\r\n]*)", data[at:end].decode(), re.M))
        size = int(head["Content-Length"])
        yield head, view[end + 4:end + 4 + size]
        at = end + 8 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload_bytes, payload_digest`` of every record below ``path``.

    Length and digest are those of the payload as read; a revisit takes them from the
    response it refers to. Each archive file is read whole by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for head, block in _records(zlib.decompress(content.as_buffer(), 31)):
                    refers_to = head.get("WARC-Refers-To")
                    payload = block[bytes(block[:512]).index(b"\r\n\r\n") + 4:]
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((int(head["WARC-Record-ID"][10:-1]), head["WARC-Type"],
                                 int(refers_to[10:-1]) if refers_to else None,
                                 None if refers_to else len(payload), None if refers_to else digest))
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(
                    zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                    names=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    heads = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
             .mapInArrow(run, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"))
    originals = (heads.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"))
                 .agg(F.first("payload_bytes").alias("_bytes"), F.first("payload_digest").alias("_digest")))
    revisits = heads.where("record_type = 'revisit'").join(originals, "refers_to", "left")
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    return heads.where("record_type = 'response'").select(names).union(
        revisits.select("page_id", "record_type", "refers_to", "_bytes", "_digest"))
