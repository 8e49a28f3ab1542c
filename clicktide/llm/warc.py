"""Web archives (WARC 1.1): a writer that stores equal pages once, and a reader that splits large files.

Every record is a gzip member of its own. To read, each task takes a range of bytes and looks for the gzip magic
number. A candidate counts if its first bytes unpack to the start of a WARC header. The task owns all records that
start in its range, also the last one, which may end beyond it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.rows import saved
from clicktide.session import fresh_path
from clicktide.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Equal payloads of at least so many bytes are stored once.
LEAST_SHARED = 1000
#: Bytes that a reading task scans, and that are read at once.
RANGE, BLOCK = 32 << 20, 1 << 20
#: Most tasks that read; beyond that many ranges, each task takes several.
MOST_TASKS = 50_000


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A gzip member with a response, or a revisit of page ``first`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    name = "" if page_id is None else page_id
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if first is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{first}>"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` files in ``folder``; return their path and size.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with the largest page_id is a response and
    the others revisit it. Null html is empty and null page ids never share. Names are new for each attempt and only
    files of successful tasks are listed. ``folder`` must be reachable by all executors through pyarrow.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = own.where((F.octet_length("payload") >= LEAST_SHARED) & F.col("page_id").isNotNull())
    shared = saved(large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    marked = own.join(shared, "digest", "left").select("page_id", "url", "payload", F.when(
        F.col("page_id") < F.col("first"), F.col("first")).alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                numbers = batch[["page_id", "first"]].astype("Int64").astype(object).where(batch[["page_id", "first"]].notna(), None)
                for page_id, first, url, body in zip(numbers["page_id"], numbers["first"], batch["url"], batch["payload"], strict=True):
                    record = _record(page_id, url, bytes(body), first, date)
                    out.write(record)
                    size += len(record)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size]})

    return saved(marked.mapInPandas(write, "path string, size long"), "archives")


def _member(file, at: int, size: int) -> tuple[bytes, int] | None:
    """The unpacked record that starts at a byte, and where it ends; None if no record starts there."""
    unpack, parts, position = zlib.decompressobj(31), [], at
    file.seek(at)
    step = 512
    while not unpack.eof and position < size:
        data = file.read(step)
        position += len(data)
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        if step == 512 and not parts[0].startswith(VERSION):
            return None
        step = BLOCK
    return (b"".join(parts), position - len(unpack.unused_data)) if unpack.eof else None


def records_in_range(path: str, start: int, end: int, size: int) -> Iterator[bytes]:
    """All records of a file that start at a byte from ``start`` to before ``end``."""
    store, inside = fs.FileSystem.from_uri(path)
    with store.open_input_file(inside) as file:
        at = start
        while at < end:
            file.seek(at)
            block = file.read(min(BLOCK, end - at) + len(MAGIC) - 1)
            offset = block.find(MAGIC)
            if offset < 0:
                at += max(1, len(block) - len(MAGIC) + 1)
                continue
            at += offset
            found = _member(file, at, size)
            if found is None:
                at += 1
                continue
            yield found[0]
            at = found[1]


def _fields(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    named = dict(re.findall(r"(?m)^([\w-]+): (.*?)\r?$", head.decode()))
    http, _, body = block[: int(named["Content-Length"])].partition(b"\r\n\r\n")

    def page(field: str) -> int | None:
        number = named.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = named["WARC-Type"] == "revisit"
    declared = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {
        "page_id": page("WARC-Record-ID"), "url": named.get("WARC-Target-URI"), "record_type": named["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload": None if revisit else body,
        "payload_bytes": declared if revisit else len(body),
        "payload_digest": b32decode(named["WARC-Payload-Digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(body).hexdigest(),
    }


def read_archives(files: DataFrame, split: int = RANGE) -> DataFrame:
    """All records of ``files`` (path, size): page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest.

    Size and digest of a response are taken from its payload; those of a revisit, whose payload is null, from its
    headers. Large files are read by several tasks.
    """
    ranges = files.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long"))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, start in batch[["path", "size", "start"]].itertuples(index=False):
                rows = []
                for record in records_in_range(path, start, min(size, start + split), size):
                    rows.append(_fields(record))
                    if len(rows) == 256:
                        yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
                if rows:
                    yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    # The rows are tiny, so without a number adaptive execution would put all ranges into one task.
    tasks = max(1, min(MOST_TASKS, ranges.count()))
    return ranges.repartition(tasks).mapInPandas(read, (
        "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write ``pages`` as web archives to shared storage and read every record back."""
    files = write_archives(read_table(spark, base_dir, "pages"), fresh_path(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
