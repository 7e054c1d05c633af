"""Web archives of pages, with a two-level index of their captures.

Pages are written as compressed WARC records; a payload that an earlier page has already is
written as a revisit of it.  The captures, keyed by reversed host and path, are sorted and
stored in compressed blocks; a sparse directory holds the first key of each block.  A lookup
searches the directory, reads one block and then only the record's byte range.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored
from tidemark.session import new_run_dir

ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000
CAPTURES = "url_key string, page_id bigint, archive string, offset bigint, length bigint"
RECORDS = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
           "url string, payload binary")


class CaptureIndex(NamedTuple):
    blocks: DataFrame  # part, first_key, last_key, block
    directory: DataFrame  # part, first_key, last_key


def url_key(url: str | None) -> str:
    """Sort key of an address: the host's names from the last to the first, then port, path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return f"!{url}"
    names = host.removeprefix("www.").split(".")
    port_part = f":{port}" if port and port != {"http": 80, "https": 443}.get(parts.scheme) else ""
    return f"{','.join(reversed(names))}{port_part}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), parts.path
    return pyarrow.fs.FileSystem.from_uri(uri)


def _record(page: dict, captured_at: str) -> bytes:
    payload = page["payload"]
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
             f"WARC-Date: {captured_at}", f"WARC-Payload-Digest: sha1:{digest}", f"Payload-Length: {len(payload)}",
             "Content-Type: text/html; charset=utf-8", f"Content-Length: {0 if revisit else len(payload)}"]
    if page["url"] is not None:
        lines.append("WARC-Target-URI: " + "".join(page["url"].splitlines()))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + (b"" if revisit else payload) + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, least_bytes: int = 0, captured_at: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in the shared scratch folder; returns the captures.

    Of equal payloads of at least ``least_bytes`` bytes the page with the smallest id is the response and
    the others revisit it.  Each task attempt writes files of its own name, and only files of attempts that
    succeeded are listed, so lost executors leave no broken capture.
    """
    folder = new_run_dir(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(folder)
        store.create_dir(base)
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for page in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                record = _record(page, captured_at)
                out.write(record)
                found.append({"url_key": url_key(page["url"]), "page_id": page["page_id"], "archive": f"{folder}/{name}", "offset": offset, "length": len(record)})
                offset += len(record)
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("url_key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))
        if out is not None:
            out.close()

    return stored(known.mapInArrow(run, CAPTURES), "captures")


def index_captures(captures: DataFrame) -> CaptureIndex:
    """Sort captures by key into compressed blocks of ``BLOCK_LINES`` lines, and list the blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def block(lines: list[dict]) -> dict:
            return {"part": lines[0]["part"], "first_key": lines[0]["url_key"], "last_key": lines[-1]["url_key"],
                    "block": zlib.compress("\n".join(json.dumps(x) for x in lines).encode(), 4)}

        out = pa.schema([("part", pa.int32()), ("first_key", pa.string()), ("last_key", pa.string()), ("block", pa.binary())])
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= BLOCK_LINES:
                yield pa.RecordBatch.from_pylist([block(held[:BLOCK_LINES])], out)
                held = held[BLOCK_LINES:]
        if held:
            yield pa.RecordBatch.from_pylist([block(held)], out)

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    blocks = stored(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        run, "part int, first_key string, last_key string, block binary"), "capture-blocks")
    return CaptureIndex(blocks, stored(blocks.drop("block"), "capture-directory"))


def _captures_in(blocks: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"].to_pylist():
                lines = [json.loads(x) for x in zlib.decompress(block).split(b"\n")]
                yield pa.RecordBatch.from_pylist(lines, pa.schema([
                    ("url_key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]))

    return blocks.select("block").mapInArrow(run, CAPTURES)


def find(index: CaptureIndex, urls: DataFrame, url: str = "url") -> DataFrame:
    """Captures of the addresses in ``urls``, reading only the blocks whose key range may hold them."""
    starts = [r[0] for r in index.directory.groupBy("part").agg(F.min("first_key").alias("k")).orderBy("k").select("k").collect()]
    parts = index.directory.groupBy("part").agg(F.min("first_key").alias("k"), F.sort_array(F.collect_list(F.struct("first_key", "last_key"))).alias("entries"))

    @F.udf("struct<url_key string, starts array<string>>")
    def place(address: str | None) -> tuple[str, list[str]]:
        key = url_key(address)
        return key, starts[max(bisect.bisect_left(starts, key) - 1, 0):bisect.bisect_right(starts, key)]

    @F.udf("array<string>")
    def search(entries: list, key: str) -> list[str]:
        first = max(bisect.bisect_left(entries, (key,)) - 1, 0)
        return [e[0] for e in entries[first:bisect.bisect_right([e[0] for e in entries], key)] if e[1] >= key]

    wanted = urls.select(place(F.col(url)).alias("p")).select("p.url_key", F.explode("p.starts").alias("k")).distinct()
    hits = wanted.join(parts, "k").select("url_key", "part", F.explode(search("entries", "url_key")).alias("first_key"))
    blocks = index.blocks.join(hits.select("part", "first_key").distinct(), ["part", "first_key"], "left_semi")
    return _captures_in(blocks).join(wanted.select("url_key").distinct(), "url_key", "left_semi")


def read_records(captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the byte range of each capture and return its record, checked against its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        out = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                         ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for capture in batch.slice(at, 1000).to_pylist():
                    if capture["archive"] != name:
                        store, path = _open_store(name := capture["archive"])
                        source = store.open_input_file(path)
                    source.seek(capture["offset"])
                    head, _, body = zlib.decompress(source.read(capture["length"]), 31).partition(b"\r\n\r\n")
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    payload, digest = body[:int(fields["Content-Length"])], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    number = lambda field: int(fields[field][len("<urn:page:"):-1]) if "None" not in fields.get(field, "None") else None
                    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record at {capture['offset']} of {name}")
                    rows.append((number("WARC-Record-ID"), int(fields["Payload-Length"]), digest, fields["WARC-Type"], number("WARC-Refers-To"),
                                 fields.get("WARC-Target-URI"), payload if with_payload else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), out)], schema=out)

    return captures.repartition("archive").sortWithinPartitions("archive", "offset").mapInArrow(run, RECORDS)


def archive(pages: DataFrame, least_bytes: int = 0, with_payload: bool = True) -> DataFrame:
    """Archive ``pages(page_id, url, html)``, index the captures and read all records back through the index.

    Returns one row per input row: page_id, payload_bytes and payload_digest (of the full payload, also for
    revisits), record_type, refers_to, url and payload.  A null html is an empty payload; a null or broken url
    is kept under a key of its own; a page without an id is a response.  Rows that repeat the smallest id
    of a payload are all responses.  Other columns are not read.
    """
    index = index_captures(write_archives(pages, least_bytes))
    return read_records(_captures_in(index.blocks), with_payload)
