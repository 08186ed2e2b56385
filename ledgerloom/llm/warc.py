"""WARC archives without repeated payloads.

Of records with the same payload one stays a ``response`` and the others
become ``revisit`` records that name it.  Only headers are shuffled to find
them: each record's payload digest and number.  The archives are then written
anew, with fresh headers and each payload once.

Archives are gzip files that Spark's text writer commits, so a lost executor
leaves no half-written ones.  A record ends with two line breaks, and the next
begins with ``WARC/1.``; reading splits the files there.  A payload may hold
that mark as well, so each record is put together again by the length that
its header states.  One task reads a gzip file from start to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import scratch_folder, stage
from ledgerloom.sources.tables import read_table

LINE = "\r\n"
MARK = "WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of numbers in base 32 as Spark writes them, and the letters of base 32 texts.
DIGITS, LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, date string, refers_to string, digest string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in base 32, 32 upper-case letters and digits."""
    sha1 = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0") for start in range(1, 41, 10)]
    return F.translate(F.concat(*parts), DIGITS, LETTERS)


def without_repeated_payloads(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Sets which records (number, digest, payload, ...) revisit another.

    Adds ``refers_to``, the smallest number among the records with the same
    payload, where that is another record's; null for the others and for
    payloads under ``least_bytes`` bytes.  Rows that repeat both number and
    payload refer to nothing if theirs is the smallest.  Records without a
    number never are the one referred to, unless no other has the payload.
    """
    headers = stage(records.where(F.octet_length("payload") >= least_bytes).select("number", "digest"), "headers")
    firsts = headers.groupBy("digest").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    # Written first: a join straight after the grouping could not split one payload's records over several tasks.
    firsts = stage(firsts.where("n > 1 and first is not null").drop("n"), "first-records")
    revisits = headers.join(firsts, "digest").where(~F.col("number").eqNullSafe(F.col("first"))).distinct()
    revisits = stage(revisits.select(F.col("number").alias("_number"), F.col("digest").alias("_digest"), "first"), "revisits")
    same = F.col("number").eqNullSafe(F.col("_number")) & (F.col("digest") == F.col("_digest"))
    return records.join(revisits, same, "left").drop("_number", "_digest").withColumnRenamed("first", "refers_to")


def record_name(number: Column) -> Column:
    """The URI that names a record; a record without a number is ``urn:record:``."""
    return F.concat(F.lit("urn:record:"), F.coalesce(number.cast("string"), F.lit("")))


def record_number(name: Column) -> Column:
    """The number in a name that ``record_name`` made, else null."""
    return F.regexp_extract(name, r"^urn:record:(-?\d+)$", 1).try_cast("long")


def header(*fields: tuple[str, Column]) -> Column:
    """Header lines and the blank line after them; fields that are null are left out."""
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(LINE))) for name, value in fields]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines], F.lit(LINE))


def write_archives(records: DataFrame, folder: str) -> None:
    """Writes records (number, uri, digest, payload, refers_to) as gzip WARC files.

    The payload is the body of an HTTP response.  Records with a
    ``refers_to`` are revisits: their HTTP header states the length of the
    body, which is left out.
    """
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + LINE),
        header(
            ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("payload").cast("string"))
        ),
    )
    # Line breaks in a URL would end its header line.
    uri = reduce(lambda url, sign: F.replace(url, F.lit(sign), F.lit(f"%{ord(sign):02X}")), "\r\n", F.col("uri"))
    body = F.when(is_revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    parts = records.select("number", "digest", "refers_to", uri.alias("uri"), http.alias("http"), body.alias("body"))
    named = lambda number: F.concat(F.lit("<"), record_name(number), F.lit(">"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    fields = header(
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", named(F.col("number"))),
        ("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(is_revisit, SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(is_revisit, named(F.col("refers_to")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", (F.octet_length("http") + F.octet_length("body")).cast("string")),
    )
    record = F.concat(F.lit(f"{MARK}1{LINE}"), fields, "http", "body")
    parts.select(record).write.option("lineSep", LINE * 2).option("compression", "gzip").text(folder)


def parsed_header(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    fields = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in fields}


class Record:
    """One record of an archive, read piece by piece."""

    def __init__(self, start: bytes):
        self.pieces = [start]
        head, blank_line, block = start.partition(b"\r\n\r\n")
        self.has_header = bool(blank_line)
        self.fields = parsed_header(head)
        self.length = int(self.fields.get("content-length") or 0)
        self.missing = self.length - len(block)

    def is_whole(self) -> bool:
        return self.has_header and self.missing <= 0

    def with_piece(self, piece: bytes) -> Record:
        """The record with what followed on a mark that was part of it, not the start of the next."""
        if not self.has_header:
            return Record(MARK.encode().join([*self.pieces, piece]))
        self.pieces.append(piece)
        self.missing -= len(MARK) + len(piece)
        return self

    def row(self) -> dict[str, str | bytes | None]:
        _, _, block = MARK.encode().join(self.pieces).partition(b"\r\n\r\n")
        block = block[: self.length]
        is_http = self.fields.get("content-type", "").startswith("application/http")
        bare = lambda name: self.fields[name].strip("<>") if name in self.fields else None
        return {
            "record_id": bare("warc-record-id"),
            "record_type": self.fields.get("warc-type"),
            "uri": self.fields.get("warc-target-uri"),
            "date": self.fields.get("warc-date"),
            "refers_to": bare("warc-refers-to"),
            "digest": self.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip WARC files in a folder.

    Returns record_id, record_type, uri, date, refers_to, digest and payload
    (of HTTP records the body).  Fields that a record's header lacks are null.
    """
    pieces = spark.read.option("lineSep", MARK).text(folder)
    pieces = pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    columns = ["record_id", "record_type", "uri", "date", "refers_to", "digest", "payload"]
    types = [*[pa.string()] * 6, pa.binary()]

    def whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(records: list[Record]) -> pa.RecordBatch:
            rows = [record.row() for record in records]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[name] for row in rows], kind) for name, kind in zip(columns, types, strict=True)], columns
            )

        record, file = None, None
        for batch in batches:
            done = []
            for here, piece in zip(batch.column("file").to_pylist(), batch.column("piece"), strict=True):
                if record is not None and here == file and not record.is_whole():
                    record = record.with_piece(piece.as_py())
                    continue
                if record is not None:
                    done.append(record)
                # A file starts with the mark, so its first piece is empty.
                record, file = Record(piece.as_py()) if len(piece.as_py()) else None, here
            yield batch_of(done)
        if record is not None:
            yield batch_of([record])

    return pieces.mapInArrow(whole_records, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes pages (page_id, url, html) as WARC files that hold each payload once; a null html is empty."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").alias("number"), F.col("url").alias("uri"), html.alias("payload"))
    records = records.withColumn("digest", payload_digest(F.col("payload")))
    write_archives(without_repeated_payloads(records, least_bytes), folder)


def resolved_records(records: DataFrame) -> DataFrame:
    """Headers of records as ``read_archives`` returns them, with the payload length of each.

    A revisit's length is that of the response it refers to, null where the
    archives lack it.  Returns record_id, record_type, refers_to, digest and
    payload_bytes.
    """
    headers = records.select(
        "record_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    headers = stage(headers, "archived")
    is_revisit = F.col("record_type") == "revisit"
    referred = headers.where(is_revisit).select(F.col("refers_to").alias("record_id")).distinct()
    originals = headers.where(~is_revisit).join(referred, "record_id").dropDuplicates(["record_id"])
    originals = stage(originals.select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes")), "originals")
    revisits = headers.where(is_revisit).drop("payload_bytes").join(originals, "refers_to", "left")
    return headers.where(~is_revisit).unionByName(revisits.withColumnRenamed("_bytes", "payload_bytes"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages without repeated payloads and lists the records read back."""
    folder = scratch_folder(spark, "archives")
    archive_pages(read_table(spark, tables_dir, "pages"), folder)
    found = resolved_records(read_archives(spark, folder))
    return found.select(
        record_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        record_number(F.col("refers_to")).alias("refers_to"),
    )
