"""Web archives (WARC 1.1): written from captures, read back, and joined to one row a capture."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100
#: Files hold so many records at most, so that a task can read one whole.
RECORDS_PER_FILE = 6000
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def _record_id(kind: str, capture: Column) -> Column:
    digits = F.md5(F.concat(F.lit(f"{kind}:"), capture.cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    given = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_END)) for name, value in fields]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in given])


def _record(kind: Column | str, record_id: Column, date: str, fields: Column, block: Column) -> Column:
    head = _lines(("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", date), ("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(F.lit(f"WARC/1.1{_END}"), head, fields, F.lit(_END), block)


def write_archives(captures: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``captures`` (page_id, url, payload binary) as gzip WARC files under a new folder.

    Each capture gives a response record, a request record if it has a url, and a metadata record with
    its page_id; the latter two name the first in WARC-Concurrent-To. Of equal payloads of 100 bytes or more, only
    that with the smallest page_id is stored; the other captures are revisit records that refer to it.
    A NULL payload is an empty one. Line breaks in a url become spaces."""
    payload = F.coalesce("payload", F.lit(b""))
    pages = captures.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = pages.where(F.octet_length("payload") >= LEAST_REVISIT)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = large.select("page_id", "digest").join(firsts, "digest").where("page_id != first").select("page_id", "first")
    pages = pages.join(again, "page_id", "left")

    own, first = _record_id("response", F.col("page_id")), F.col("first")
    revisit = first.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), _lines(("Content-Length", F.octet_length("payload").cast("string"))), F.lit(_END))
    answer = _record(
        F.when(revisit, "revisit").otherwise("response"),
        own,
        date,
        _lines(
            ("WARC-Target-URI", F.col("url")),
            ("Content-Type", "application/http; msgtype=response"),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            ("WARC-Profile", F.when(revisit, IDENTICAL_PAYLOAD)),
            ("WARC-Refers-To", F.when(revisit, _record_id("response", first))),
        ),
        F.when(revisit, http).otherwise(F.concat(http, F.col("payload").cast("string"))),
    )
    parts = F.regexp_extract("url", "^[^:/?#]+://([^/?#]*)", 1), F.regexp_replace("url", "^[^:/?#]+://[^/?#]*|#.*$", "")
    get = F.concat(F.lit("GET "), F.when(parts[1] == "", "/").otherwise(parts[1]), F.lit(" HTTP/1.1\r\nHost: "), parts[0], F.lit(_END + _END))
    same = ("WARC-Concurrent-To", own)
    request = _record("request", _record_id("request", F.col("page_id")), date, _lines(("WARC-Target-URI", F.col("url")), ("Content-Type", "application/http; msgtype=request"), same), get)
    about = _record("metadata", _record_id("metadata", F.col("page_id")), date, _lines(("Content-Type", "application/warc-fields"), same), _lines(("page-id", F.col("page_id").cast("string"))))
    records = pages.select(F.explode(F.array(answer, request, about)).alias("record")).where(F.col("record").isNotNull())
    # a record ends with two line breaks, which the text writer puts after each row
    records.write.option("lineSep", _END + _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.decode("utf-8", "replace").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in pairs}


def parse_records(content: bytes) -> Iterator[dict[str, object]]:
    """The records of one archive file, plain or gzip in any number of members."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = b""
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            head += line
        fields = _fields(head)
        block = stream.read(int(fields.get("content-length", 0)))
        http, gap, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
        length = _fields(http).get("content-length", "")
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "url": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest"),
            "http_length": int(length) if length.isdigit() else None,
            "payload": payload,
        }


_SCHEMA = pa.schema([(n, pa.string()) for n in ("record_type", "record_id", "concurrent_to", "refers_to", "url", "payload_digest")] + [("http_length", pa.int64()), ("payload", pa.binary())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files under a folder, one row each; ``payload`` is the block without
    its HTTP head. A file is read whole by one task."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                some: list[dict[str, object]] = []
                for record in parse_records(content.as_py()):
                    some.append(record)
                    if len(some) == 500:
                        yield pa.RecordBatch.from_pylist(some, _SCHEMA)
                        some = []
                yield pa.RecordBatch.from_pylist(some, _SCHEMA)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(path).select("content")
    kinds = "record_type string, record_id string, concurrent_to string, refers_to string, url string, payload_digest string"
    return files.mapInArrow(rows, f"{kinds}, http_length long, payload binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit record: ``response``, and the ``request`` and ``metadata``
    records that name it in WARC-Concurrent-To (NULL if there is none, the smallest record id if several).

    Any columns beside record_type, record_id and concurrent_to are carried along."""
    whole = F.struct(*records.columns)
    responses = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", whole.alias("response"))
    for kind in ("request", "metadata"):
        others = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        others = others.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min_by(whole, "record_id").alias(kind))
        responses = responses.join(others, "record_id", "left")
    return responses.select("response", "request", "metadata")
