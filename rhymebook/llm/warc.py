"""Web archives: write pages as WARC files, make any file's records readable one by one, and read them back.

Many crawlers compress a WARC file as one gzip stream, which can only be read from its start. `normalise` inflates such a
stream once, writes each record as a gzip member of its own and notes where it lies; after that any record is one seek
away. A page whose payload another page has too is written as a `revisit` that refers to it.

Files lie in a folder that all executors share. Each task writes under a name of its own and reports it, so a task that
is run again leaves at most an unused file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rhymebook.plans.workspace import reliable_checkpoint

#: Payloads of fewer bytes are always stored.
LEAST_REVISIT_BYTES = 1000
_PAGE = "<urn:page:{}>"
_DATE = "2000-01-01T00:00:00Z"

INDEX = "path string, offset long, bytes long, record_id string, record_type string"
RECORD = "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def plan_records(pages: DataFrame) -> DataFrame:
    """Decide which pages are stored: page_id, url, payload and refers_to, the page that holds an equal payload or null.

    `pages` has page_id, url and html; null html is an empty payload. Of equal payloads of LEAST_REVISIT_BYTES or more,
    the one with the largest page_id is stored.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    holders = (pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    return pages.join(holders, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join(c for c in url or "" if c not in "\r\n")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_PAGE.format(page_id)}",
             f"WARC-Date: {_DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_PAGE.format(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records as WARC files, each one gzip stream, into `folder` (a URI). Returns their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    raw = store.open_output_stream(path, compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=5, mtime=0)
                out.write(_record(**row))
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return reliable_checkpoint(records.mapInArrow(write, "path string"))


def _read_record(stream) -> tuple[bytes, dict[str, str], bytes] | None:
    """The next record: its head, byte for byte, the last value of each header by lower-case name, and its block; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no record begins here: {line[:60]!r}")
    head, headers = [line], {}
    while (line := stream.readline()).strip():
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    size = int(headers["content-length"])
    block = stream.read(size)
    if len(block) < size:
        raise EOFError("the file ends inside a record")
    return b"".join([*head, line]), headers, block


def _payload(headers: dict[str, str], block: bytes) -> tuple[int, str, bytes]:
    """Size, hexadecimal SHA-1 and bytes of a record's payload. A revisit's size and digest are those it states.

    The payload of an HTTP message is its body, that of any other record the whole block.
    """
    http, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    stated = stated.lower() if len(stated) == 40 else base64.b32decode(stated).hex() if len(stated) == 32 else None
    if headers.get("warc-type") == "revisit":
        sizes = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        return (sizes or [len(payload)])[0], stated, payload
    digest = hashlib.sha1(payload).hexdigest()
    if stated and digest != stated:
        raise ValueError(f"damaged payload: {headers.get('warc-record-id')}")
    return len(payload), digest, payload


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC files so that each record is a gzip member of its own, and return the index of all records.

    `archives` has the column `path`; plain members or one stream for the whole file are read alike. New files go to
    `folder`. The index has the file, the member's offset and size in bytes, and the record's id and type.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            new, at, rows = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, []
            with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw, \
                    store.open_output_stream(new, compression=None, buffer_size=1 << 20) as out, gzip.GzipFile(fileobj=raw) as stream:
                while found := _read_record(stream):
                    head, headers, block = found
                    member = gzip.compress(head + block + b"\r\n\r\n", 5, mtime=0)
                    out.write(member)
                    rows.append((new, at, len(member), headers.get("warc-record-id"), headers.get("warc-type")))
                    at += len(member)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["path", "offset", "bytes", "record_id", "record_type"])

    return reliable_checkpoint(archives.repartition(F.col("path")).mapInArrow(rewrite, INDEX))


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read indexed records, each from its own place. Payload size and digest (hexadecimal SHA-1) are of the full payload.

    A payload is checked against the digest that its record states, if any. That of a revisit is null, as are all if
    payloads=False. Records other than pages, such as `warcinfo`, are read alike.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        file, opened = None, None
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows = []
                for place in part.to_pylist():
                    if place["path"] != opened:
                        file, opened = store.open_input_file(place["path"]), place["path"]
                    member = gzip.decompress(file.read_at(place["bytes"], place["offset"]))
                    _, headers, block = _read_record(io.BytesIO(member))
                    size, digest, payload = _payload(headers, block)
                    kind = headers.get("warc-type")
                    rows.append((headers.get("warc-record-id"), kind, size, digest, headers.get("warc-refers-to"),
                                 payload if kind != "revisit" and payloads else None))
                types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])

    return index.mapInArrow(read, RECORD)


def page_of(record_id: str) -> Column:
    """The page_id in a record id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).cast("long")
