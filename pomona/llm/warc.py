"""Web archives: write WARC files with an index, and read selected records back.

The index holds each record's file, offset, length, URL and digest. Reads sort
the selected records by place and fetch neighbouring ones in one range request.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.session import broadcast_if_small, scratch_path, ship_package, write_scratch
from pomona.sources.store import open_store

FILE_BYTES = 256 << 20
LEAST_REVISIT = 1000  # bytes; smaller payloads are always stored
GAP, RUN = 64 << 10, 8 << 20  # bytes skipped rather than parting two reads; longest read
TASK_BYTES = 128 << 20  # most bytes of records that one task reads
_RECORD = "<urn:page:{}>"
INDEX = "page_id bigint, file string, offset bigint, length bigint, url string, digest string, record_type string"


def _record(page: int | None, url: str, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One gzipped WARC record; ``original`` makes it a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = ["WARC/1.0", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {_RECORD.format(page)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if original is not None:
        head[5:5] = ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                     f"WARC-Refers-To: {_RECORD.format(original)}"]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse_record(raw: bytes) -> dict:
    """A record's WARC headers (lower-case names), its HTTP headers and its payload."""
    file = io.BytesIO(zlib.decompress(raw, wbits=31))

    def headers() -> dict[str, str]:
        file.readline()
        lines = iter(lambda: file.readline().rstrip(b"\r\n").decode(), "")
        return {name.lower(): value.strip() for name, value in (line.split(":", 1) for line in lines)}

    warc = headers()
    end = file.tell() + int(warc["content-length"])
    http = headers()
    return {"warc": warc, "http": http, "payload": file.read(end - file.tell())}


def write_archive(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write one record per row of ``pages`` to ``folder`` and return the index.

    ``pages`` needs ``page_id`` (bigint), ``url`` and ``html``. The payload is the
    html in UTF-8, empty for null. Of equal payloads of at least ``least_revisit``
    bytes, the one with the largest page_id is stored and the others revisit it.
    Repeated rows are written each, and rows equal to the stored one are stored
    too; a null page_id is never a revisit. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = rows.where(F.length("payload") >= least_revisit).select("page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
    revisits, _ = write_scratch(
        large.join(stored.where("least < original").drop("least"), "digest").where("page_id < original").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_store(folder)
        fs.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
                        out, at = fs.open_output_stream(f"{root}/{name}", compression=None), 0
                    url = quote(row["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    raw = _record(row["page_id"], url, row["payload"], digest, row["original"], date)
                    out.write(raw)
                    index.append((row["page_id"], f"{folder}/{name}", at, len(raw), row["url"], row["digest"],
                                  "response" if row["original"] is None else "revisit"))
                    at += len(raw)
                if index:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int64(), pa.int64(),
                                                                      pa.string(), pa.string(), pa.string()))],
                        names=[f.split()[0] for f in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    decided = rows.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")
    return write_scratch(decided.mapInArrow(write, INDEX), "archive-index")[0]


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` selects, in coalesced range reads.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``refers_to``.
    A stored payload's digest is computed anew and must match its header. The work
    is divided by the bytes to read, not by the size of the small index: every core
    gets a share as long as that fills a read, and no task more than TASK_BYTES.
    """
    def page(value: str | None) -> int | None:
        text = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text not in ("", "None") else None

    def rows(raw: bytes):
        record = parse_record(raw)
        warc, revisit = record["warc"], record["warc"]["warc-type"] == "revisit"
        digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
        if not revisit and hashlib.sha1(record["payload"]).hexdigest() != digest:
            raise ValueError(f"damaged payload in {warc['warc-record-id']}")
        return (page(warc["warc-record-id"]), warc["warc-target-uri"], warc["warc-type"], None if revisit else record["payload"],
                int(record["http"]["content-length"]), digest, page(warc.get("warc-refers-to")))

    kinds = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64())
    names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            i = 0
            while i < len(places):
                name, start, length = places[i]
                j, end = i + 1, start + length
                while (j < len(places) and places[j][0] == name and places[j][1] <= end + GAP
                       and places[j][1] + places[j][2] - start <= RUN):
                    end, j = max(end, places[j][1] + places[j][2]), j + 1
                if name != opened:
                    fs, path = open_store(name)
                    opened, file = name, fs.open_input_file(path)
                raw = file.read_at(end - start, start)
                found = [rows(raw[at - start:at - start + n]) for _, at, n in places[i:j]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=names)
                i = j

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, -(-size // TASK_BYTES), min(index.sparkSession.sparkContext.defaultParallelism, -(-size // RUN)))
    chosen = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return chosen.mapInArrow(read, "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
                                   "payload_digest string, refers_to bigint")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and describe every record as read back."""
    index = write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_path(spark, "archive"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
