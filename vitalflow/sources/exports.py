"""Uploaded XML health exports: validation and record extraction.

Each upload's body is one XML document. A document counts only if the whole
body is well-formed XML 1.0 (an internal DTD subset is allowed); a body cut off
mid-record, without its closing root tag, with junk after the root, empty, or
null yields no records at all, not even those before the fault. Records are all
``Record`` elements at any depth (inside ``Correlation`` too), excluding
commented-out ones, with their ``type, value, unit, startDate, endDate``
attributes as written (entities decoded, absent attributes null).

Parsing runs on the executors with the standard library's streaming expat
parser inside ``mapInPandas``: documents are independent, so the work spreads
over as many tasks as there are document partitions, and each document is
streamed through the parser without building a tree. Spark's own XML reader is
not used because it returns the records before a cut without reporting an error.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The parsing functions below run in Python workers. They depend only on the
# standard library and pandas, so they are shipped by value and the workers do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_TAG = "Record"
RECORD_FIELDS = ["type", "value", "unit", "startDate", "endDate"]

STATUS_SCHEMA = "doc_id bigint, subject_id bigint, status string, records bigint"
RECORD_SCHEMA = (
    "doc_id bigint, subject_id bigint, type string, value string, unit string, "
    "startDate string, endDate string"
)


def scan_document(body: str | None, keep_records: bool):
    """(status, record count, records) of one document body."""
    if body is None:
        return "missing", 0, []
    found: list[tuple] = []
    count = 0

    def start(name, attrs):
        nonlocal count
        if name == RECORD_TAG:
            count += 1
            if keep_records:
                found.append(tuple(attrs.get(f) for f in RECORD_FIELDS))

    parser = expat.ParserCreate()
    # Report only attributes written in the document, never DTD defaults.
    parser.specified_attributes = True
    parser.StartElementHandler = start
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return "malformed", 0, []
    return "ok", count, found


def _status_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = [(d, s, *scan_document(b, False)[:2])
               for d, s, b in zip(pdf["doc_id"], pdf["subject_id"], pdf["body"])]
        yield pd.DataFrame(out, columns=["doc_id", "subject_id", "status", "records"])


def _record_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["doc_id", "subject_id", *RECORD_FIELDS]
    for pdf in batches:
        for d, s, b in zip(pdf["doc_id"], pdf["subject_id"], pdf["body"]):
            status, _, recs = scan_document(b, True)
            if status == "ok" and recs:
                yield pd.DataFrame([(d, s, *r) for r in recs], columns=cols)


def ingest_status(documents: DataFrame) -> DataFrame:
    """One row per document: ``missing``, ``ok`` or ``malformed``, and its record count when ok."""
    return documents.select("doc_id", "subject_id", "body").mapInPandas(_status_batches, STATUS_SCHEMA)


def export_records(documents: DataFrame) -> DataFrame:
    """One text row per record of every well-formed document; identical re-uploads repeat theirs.

    Validation and extraction happen in the same pass over each body: records
    are emitted only once the whole document has parsed.
    """
    return documents.select("doc_id", "subject_id", "body").mapInPandas(_record_batches, RECORD_SCHEMA)


def _parsed_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["doc_id", "subject_id", "status", "records", *RECORD_FIELDS]
    nothing = [None] * len(RECORD_FIELDS)
    for pdf in batches:
        for d, s, b in zip(pdf["doc_id"], pdf["subject_id"], pdf["body"]):
            status, count, recs = scan_document(b, True)
            rows = [(d, s, status, count, *nothing)]
            if status == "ok":
                rows += [(d, s, None, None, *r) for r in recs]
            yield pd.DataFrame(rows, columns=cols).astype({"records": "Int64"})


def parsed_documents(documents: DataFrame) -> DataFrame:
    """Status and records of every document from one pass over its body.

    A document has one row with its ``status`` and number of ``records``, and one row per
    record, where both are null. Stored, it spares later steps the bodies.
    """
    schema = "doc_id bigint, subject_id bigint, status string, records bigint, " + ", ".join(
        f"{f} string" for f in RECORD_FIELDS)
    return documents.select("doc_id", "subject_id", "body").mapInPandas(_parsed_batches, schema)


def parsed_status(parsed: DataFrame) -> DataFrame:
    """The status rows of ``parsed_documents``, as ``ingest_status`` gives them."""
    return parsed.where("status is not null").select("doc_id", "subject_id", "status", "records")


# An export file's path tells whose it is, its key and when it was uploaded, in folders such as
# subject_id=7/doc_id=12/uploaded_at=2030-01-05T10.11.12.000000Z, in any order.
UPLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH.mm.ss.SSSSSSX"


def _path_facts(path: Column) -> dict[str, Column]:
    def fact(name: str) -> Column:
        return F.nullif(F.regexp_extract(path, f"/{name}=([^/]*)/", 1), F.lit(""))

    return {"doc_id": fact("doc_id").try_cast("bigint"), "subject_id": fact("subject_id").try_cast("bigint"),
            "uploaded_at": F.try_to_timestamp(fact("uploaded_at"), F.lit(UPLOAD_TIME_FORMAT))}


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, subject_id, uploaded_at)`` of every export file below ``folder``, from its path alone."""
    # The listing that Spark keeps of any input; scans leave out files without a byte.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).inputFiles()
    files = spark.createDataFrame([(path,) for path in listed], "path string")
    facts = _path_facts(F.col("path"))
    return files.select(*(column.alias(name) for name, column in facts.items()))


class _FileScan:
    """One file going through the parser, piece by piece."""

    def __init__(self, path: str):
        self.path = path
        self.count = 0
        self.found: list[tuple] = []
        self.broken = False
        self.parser = expat.ParserCreate()
        self.parser.specified_attributes = True
        self.parser.StartElementHandler = self._start

    def _start(self, name: str, attrs: dict) -> None:
        if name == RECORD_TAG:
            self.count += 1
            self.found.append(tuple(attrs.get(f) for f in RECORD_FIELDS))

    def feed(self, data: bytes, last: bool = False) -> Iterator[pa.RecordBatch]:
        """The records that end in ``data``; after the ``last`` piece also the file's status."""
        if not self.broken:
            try:
                self.parser.Parse(data, last)
            except expat.ExpatError:
                self.broken = True
        rows = [] if self.broken else [(self.path, None, None, *r) for r in self.found]
        self.found = []
        if last:
            status = ("malformed", 0) if self.broken else ("ok", self.count)
            rows.append((self.path, *status, *[None] * len(RECORD_FIELDS)))
        if rows:
            kinds = [pa.string(), pa.string(), pa.int64(), *[pa.string()] * len(RECORD_FIELDS)]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                  names=["path", "status", "records", *RECORD_FIELDS])


def _streamed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse files whose lines come in order, file after file; only one batch of lines is held."""
    scan = None
    for batch in batches:
        for path, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0)):
            if scan is None or scan.path != path:
                if scan is not None:
                    yield from scan.feed(b"", last=True)
                scan = _FileScan(path)
            yield from scan.feed(b"".join(line + b"\n" for _, line in rows))
    if scan is not None:
        yield from scan.feed(b"", last=True)


def parsed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Status and records of every XML export file below ``folder``, as ``parsed_documents`` gives them.

    Files are read as lines and streamed through the parser in order, so a file's size is not
    bound by what fits into one row or a task's memory; only a single line is. Records of a
    file that turns out to be broken further on are given too: take those of ``ok`` files only.
    """
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"), F.col("value").cast("binary").alias("value")))
    schema = "path string, status string, records bigint, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
    parsed = (lines.repartition("path").sortWithinPartitions("path", "block", "line").select("path", "value")
              .mapInArrow(_streamed_batches, schema))
    facts = _path_facts(F.col("path"))
    parsed = parsed.select(facts["doc_id"].alias("doc_id"), facts["subject_id"].alias("subject_id"), "status", "records",
                           *RECORD_FIELDS)
    # Files without a byte have no lines.
    seen = parsed.where("status is not null").select("doc_id")
    empty = export_files(spark, folder).join(seen, "doc_id", "left_anti").select(
        "doc_id", "subject_id", F.lit("malformed").alias("status"), F.lit(0).cast("bigint").alias("records"),
        *(F.lit(None).cast("string").alias(f) for f in RECORD_FIELDS))
    return parsed.unionAll(empty)


def latest_good_documents(documents: DataFrame, status: DataFrame) -> DataFrame:
    """Per subject, the well-formed document uploaded last (ties by greater ``doc_id``)."""
    ok = status.where(F.col("status") == "ok").select("doc_id")
    meta = documents.select("doc_id", "subject_id", "uploaded_at").join(ok, "doc_id", "left_semi")
    chosen = meta.groupBy("subject_id").agg(
        F.max_by("doc_id", F.struct("uploaded_at", "doc_id")).alias("doc_id")
    ).select("doc_id")
    return documents.join(chosen, "doc_id", "left_semi")
