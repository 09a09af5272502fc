"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each, so a record can be read alone. Of
pages with equal payloads, the one with the smallest id is stored as a ``response`` and
the others as ``revisit`` records that refer to it.

The index has two levels. Below, captures are sorted by key, the URL with its host
reversed (``com,example,www)/path``), and cut into compressed blocks of lines. Above, a
sparse directory holds one row per block: its first and last key and where it lies. A
lookup binary-searches the directory, reads one block, binary-searches its lines, and
reads one record. Requests are sorted like the index, so each task loads only the stretch
of the directory that its requests span, and neighbours share a block.

Files are written through the file system of the archive's folder. Each attempt of a task
writes files of its own, and only those of finished tasks are named in the tables.
"""

from __future__ import annotations

import bisect
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import whole_text, written

#: Payloads under so many bytes are always stored whole.
MIN_REVISIT_BYTES = 100
#: Captures in a block of the index.
BLOCK_LINES = 1000
CAPTURE_DATE = "1970-01-01T00:00:00Z"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

_LONG, _STRING = T.LongType(), T.StringType()
CAPTURES = T.StructType([T.StructField("key", _STRING), T.StructField("archive", _STRING),
                         T.StructField("at", _LONG), T.StructField("length", _LONG)])
DIRECTORY = T.StructType([T.StructField("first", _STRING), T.StructField("last", _STRING),
                          T.StructField("file", _STRING), T.StructField("at", _LONG), T.StructField("length", _LONG)])
RECORDS = T.StructType([
    T.StructField("page_id", _LONG), T.StructField("url", _STRING), T.StructField("record_type", _STRING),
    T.StructField("payload_bytes", _LONG), T.StructField("payload_digest", _STRING),
    T.StructField("refers_to", _LONG), T.StructField("payload", T.BinaryType())])


def _arrow(schema: T.StructType, columns: list[list]) -> pa.RecordBatch:
    kinds = {T.LongType: pa.int64(), T.StringType: pa.string(), T.BinaryType: pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[type(f.dataType)]) for c, f in zip(columns, schema.fields)], names=schema.names)


def capture_key(url: str = "url", page_id: str = "page_id") -> Column:
    """The sort key of a capture: reversed host, path and query, then the page's id.

    Scheme, user, port and fragment are left out. A missing URL or one without a host
    sorts first.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(F.lower(address), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)
    path = F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    number = F.coalesce(F.lpad(F.col(page_id).cast("string"), 20, "0"), F.lit("-"))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path, F.lit(" "), number)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    body = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {CAPTURE_DATE}",
        # Characters that would break the header line are written as percent codes.
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or ""),
        f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(3, wbits=31)
    whole = "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"
    return packer.compress(whole) + packer.flush()


def _parsed(record: bytes) -> tuple:
    """A record's fields in the order of RECORDS; digest and length of a response are measured."""
    head, _, body = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    number = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:"):-1]) else None
    payload = body[len(HTTP_HEAD):int(fields["Content-Length"])]
    kept = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        measured = int(fields["X-Payload-Length"]), kept
        payload = None
    else:
        measured = len(payload), sha256(payload).hexdigest()
        if measured[1] != kept:
            raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], *measured,
            number("WARC-Refers-To"), payload)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives; returns the captures (key, archive, at, length)."""
    stored = pages.select("page_id", "url", whole_text("html").alias("html"), capture_key().alias("key"))
    digest = F.sha2(F.col("html").cast("binary"), 256)
    repeated = written(
        stored.filter(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), folder, "repeated")
    told = stored.withColumn("digest", digest).join(repeated, "digest", "left").select(
        "page_id", "url", F.col("html").cast("binary"), "key", "digest",
        F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first")).alias("refers_to"))
    target = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(target)
        store.create_dir(path, recursive=True)
        archive, at = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(archive, compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, key, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                    record = _record(page_id, url, html, digest, refers_to)
                    out.write(record)
                    rows.append((key, archive, at, len(record)))
                    at += len(record)
                if rows:
                    yield _arrow(CAPTURES, list(zip(*rows)))

    return written(told.mapInArrow(write, CAPTURES), folder, "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into compressed blocks; returns and stores the sparse directory."""
    target = f"{folder}/index"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(target)
        store.create_dir(path, recursive=True)
        file, at, lines, blocks = f"{path}/{uuid.uuid4().hex}.cdx.z", 0, [], []
        with store.open_output_stream(file, compression=None) as out:
            def close() -> None:
                nonlocal at, lines
                packed = zlib.compress("\n".join(json.dumps(line) for line in lines).encode())
                out.write(packed)
                blocks.append((lines[0][0], lines[-1][0], file, at, len(packed)))
                at, lines = at + len(packed), []

            for batch in batches:
                for line in zip(*[c.to_pylist() for c in batch.columns]):
                    # Captures with one key stay in one block.
                    if len(lines) >= BLOCK_LINES and line[0] != lines[-1][0]:
                        close()
                    lines.append(line)
            if lines:
                close()
        if blocks:
            yield _arrow(DIRECTORY, list(zip(*blocks)))

    in_order = captures.repartitionByRange("key").sortWithinPartitions("key")
    return written(in_order.mapInArrow(write, DIRECTORY), folder, "directory")


def read_captures(requests: DataFrame, folder: str) -> DataFrame:
    """The archived records for requests (page_id, url), found through the index.

    Each distinct request gives every record with its key, and none if there is no such
    capture. Revisits have no payload, but the length and digest of the one they refer to.
    """
    directory = f"{folder}/directory"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(directory)

        @lru_cache(16)
        def opened(file: str) -> pa.NativeFile:
            return store.open_input_file(file)

        @lru_cache(4)
        def block(file: str, at: int, length: int) -> tuple[list[str], list[list]]:
            lines = [json.loads(x) for x in zlib.decompress(opened(file).read_at(length, at)).decode().split("\n")]
            return [line[0] for line in lines], lines

        for batch in batches:
            keys = batch.column(0).to_pylist()
            if not keys:
                continue
            spanned = (ds.field("last") >= keys[0]) & (ds.field("first") <= keys[-1])
            blocks = sorted(ds.dataset(path, filesystem=store, format="parquet").to_table(filter=spanned).to_pylist(),
                            key=lambda b: b["first"])
            lasts = [b["last"] for b in blocks]
            found = []
            for key in keys:
                k = bisect.bisect_left(lasts, key)
                if k == len(blocks) or blocks[k]["first"] > key:
                    continue
                names, lines = block(blocks[k]["file"], blocks[k]["at"], blocks[k]["length"])
                for _, archive, at, length in lines[bisect.bisect_left(names, key):bisect.bisect_right(names, key)]:
                    found.append(_parsed(opened(archive).read_at(length, at)))
                    if len(found) == 500:
                        yield _arrow(RECORDS, list(zip(*found)))
                        found = []
            if found:
                yield _arrow(RECORDS, list(zip(*found)))

    keys = requests.select(capture_key().alias("key")).distinct()
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, folder: str) -> str:
    """Write archives and index of pages (page_id, url, html) below a shared folder, and return it.

    A missing page is an empty payload. Pages that share the smallest id of a payload are
    all stored whole; pages without an id never are what others refer to. Repeated rows are
    captures of their own, an empty table gives an empty index, other columns are left out.
    """
    write_index(write_archives(pages, folder), folder)
    return folder
