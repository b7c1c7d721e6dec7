"""Writing pages as WARC archives and assembling captures from archives.

A capture is up to three records: the response (or a revisit that refers to an
equal one), the request and metadata. The last two name the first in their
WARC-Concurrent-To header. `read_captures` joins the three and returns one nested
row per capture.

Spark's text writer puts out the records, so archives can lie in any store that
Spark writes to. Each file is one gzip stream of at most 20,000 records.

A null page counts as empty. Control characters and blanks in a URL become %20, and
a null URL is urn:unknown. Rows that repeat a page id are separate captures; a
null id stays null and is never referred to. Other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 20_000
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("record_id", "record_type", "target_uri", "concurrent_to", "refers_to", "payload_digest")
_HEADERS = dict(zip(("warc-record-id", "warc-type", "warc-target-uri", "warc-concurrent-to", "warc-refers-to", "warc-payload-digest"), FIELDS))
_RECORDS = ", ".join(f"{name} string" for name in FIELDS) + ", content binary, payload_bytes long, payload_sha1 string"


def _record_id(kind: str, capture: str) -> Column:
    """A record's URN, the same each time that the row is computed."""
    digest = F.md5(F.concat(F.lit(f"{kind}:"), F.col(capture).cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: dict[str, Column], content: Column) -> Column:
    """A record without the two line ends after it; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    head = F.concat_ws(END, F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")))
    return F.concat(head, F.lit(END * 2), content)


def write_pages(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write three records per page to a new folder.

    Of pages with equal contents of at least 1000 bytes, the one with the
    largest id is the response and the others revisit it.
    """
    uri = F.coalesce(F.regexp_replace(url, "[\\x00-\\x20\\x7F]", "%20"), F.lit("urn:unknown"))
    rows = (pages.select(F.monotonically_increasing_id().alias("capture"), F.col(key).cast("long").alias("page_id"), uri.alias("uri"), F.coalesce(html, F.lit("")).alias("payload"))
            .withColumns({"size": F.octet_length("payload"), "sha1": F.sha1("payload")}))
    shared = (rows.where(F.col("size") >= LEAST_SHARED_BYTES).where("page_id is not null").groupBy("sha1")
              .agg(F.max(F.struct("page_id", "capture")).alias("origin"), F.count("*").alias("n")).where("n > 1")
              .select("sha1", F.col("origin.capture").alias("origin"), F.col("origin.page_id").alias("origin_page")))
    rows = rows.join(shared, "sha1", "left").withColumn("revisit", F.coalesce(F.col("origin_page") != F.col("page_id"), F.lit(False)))

    length = F.col("size").cast("string")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), length, F.lit(END * 2))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("uri")}
    own, sha1 = _record_id("response", "capture"), F.concat(F.lit("sha1:"), "sha1")
    response = _record({"WARC-Type": F.lit("response"), "WARC-Record-ID": own, **common, "WARC-Payload-Digest": sha1,
                        "Content-Type": F.lit("application/http;msgtype=response")}, F.concat(head, "payload"))
    revisit = _record({"WARC-Type": F.lit("revisit"), "WARC-Record-ID": own, **common, "WARC-Payload-Digest": sha1, "WARC-Profile": F.lit(PROFILE),
                       "WARC-Refers-To": _record_id("response", "origin"), "Content-Type": F.lit("application/http;msgtype=response")}, head)
    request = _record({"WARC-Type": F.lit("request"), "WARC-Record-ID": _record_id("request", "capture"), **common, "WARC-Concurrent-To": own,
                       "Content-Type": F.lit("application/http;msgtype=request")}, F.concat(F.lit("GET "), "uri", F.lit(f" HTTP/1.1{END * 2}")))
    about = F.concat_ws(END, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.concat(F.lit("payload-length: "), length), F.lit(""))
    metadata = _record({"WARC-Type": F.lit("metadata"), "WARC-Record-ID": _record_id("metadata", "capture"), **common, "WARC-Concurrent-To": own,
                        "Content-Type": F.lit("application/warc-fields")}, about)
    records = rows.select(F.explode(F.array(F.when(F.col("revisit"), revisit).otherwise(response), request, metadata)).alias("value"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip", lineSep=END * 2)


def records_in(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, content) of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        content = stream.read(int(headers["content-length"]))
        if len(content) != int(headers["content-length"]):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, content


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in a folder: gzip files named *.gz and plain ones named *.warc.

    For HTTP responses, payload_bytes and payload_sha1 are those of the body as read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*FIELDS, "content", "payload_bytes", "payload_sha1"]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string()] * len(FIELDS) + [pa.binary(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for files in batches:
            for value in files.column("content"):
                raw = io.BytesIO(value.as_buffer())
                stream = gzip.GzipFile(fileobj=raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, size = [], 0
                for headers, content in records_in(io.BufferedReader(stream)):
                    found = {_HEADERS[k]: v for k, v in headers.items() if k in _HEADERS}
                    body = content.partition(b"\r\n\r\n")[2] if found["record_type"] == "response" else None
                    rows.append((*map(found.get, FIELDS), content, None if body is None else len(body), None if body is None else hashlib.sha1(body).hexdigest()))
                    size += len(content)
                    if size > 4 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").load(folder)
    return files.select("content").mapInArrow(run, _RECORDS)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture: target_uri and the structs response, request and metadata.

    `response` is the response or revisit record; the other two are null where
    the archive has none. All records of a capture must lie in the folder.
    """
    records = read_records(spark, folder)
    whole = F.struct(*records.columns)
    main = F.col("record_type").isin("response", "revisit")
    # One exchange joins the records, on the id that a capture's other records name.
    parts = {"response": main, "request": F.col("record_type") == "request", "metadata": F.col("record_type") == "metadata"}
    # Records of no capture, such as those that describe an archive, would all meet under one null id.
    return (records.withColumn("capture", F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to"))).where("capture is not null").groupBy("capture")
            .agg(*[F.first(F.when(kind, whole), ignorenulls=True).alias(name) for name, kind in parts.items()])
            .where("response is not null").select("response.target_uri", *parts))


def metadata_field(name: str) -> Column:
    """The number in a field of a capture's metadata record, or null."""
    found = F.regexp_extract(F.col("metadata.content").cast("string"), f"(?m)^{name}: (-?[0-9]+)", 1)
    return F.when(found != "", found.cast("long"))
