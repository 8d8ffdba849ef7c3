"""WARC archives of web pages: written in one stream, then given a member per record.

Writing a whole archive as one gzip stream is quick but leaves no way to read a
single record.  ``normalized`` inflates each such stream once, writes every record
as a gzip member of its own, and returns an index of their offsets.  Meanwhile
records whose payload another record holds become revisits of it.  Archives and
index live in the session's shared work folder; each attempt of a task writes files
of its own, and only those named in the index count.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlsmith.session import fresh_dir, settled

ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 20
GZIP = 31  # zlib's window setting for gzip headers
MANIFEST = "archive string, place int, page_id long, payload_bytes long, payload_digest string"
INDEX = "archive string, start long, length long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(kind: str, page_id: int | None, url: str, date: str, digest: str, http: bytes, payload: bytes = b"", refers_to: int | None = None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP head, which says how long the payload is."""
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return b"".join((head.encode(), http, payload, b"\r\n\r\n"))


def fields_of(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def number(name: str | None) -> int | None:
    found = re.search(r"-?\d+", name or "")
    return int(found[0]) if found else None


def _place(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else FileSystem.from_uri(f"file://{folder}")


def _write(folder: str, date: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _place(folder)
        files.create_dir(path)
        out, rows, size, name, pack = None, [], 0, "", None

        def close() -> pa.RecordBatch:
            out.write(pack.flush())
            out.close()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["archive", "place", "page_id", "payload_bytes", "payload_digest"]).cast(_MANIFEST)

        for batch in batches:
            for page_id, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html"))):
                if out is None:
                    name, rows, size = f"{uuid.uuid4().hex}.warc.gz", [], 0
                    out, pack = files.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(level, wbits=GZIP)
                payload = (html.as_py() or "").encode()
                digest = b32encode(sha1(payload).digest()).decode()
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                whole = record("response", page_id.as_py(), quote(url.as_py() or "about:blank", safe=":/?#[]@!$&'()*+,;=%"), date, digest, http, payload)
                out.write(pack.compress(whole))
                rows.append((name, len(rows), page_id.as_py(), len(payload), digest))
                size += len(whole)
                if size >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return run


_MANIFEST = pa.schema([("archive", pa.string()), ("place", pa.int32()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def write_streams(pages: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives of one gzip stream each; returns their contents by place."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return settled(rows.mapInArrow(_write(folder, date, level), MANIFEST), "manifest")


def stream_records(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Heads and bodies of the records in a gzip stream, one or more members, inflated once."""
    held, inflate = bytearray(), zlib.decompressobj(GZIP)

    def more() -> bool:
        nonlocal inflate
        for chunk in chunks:
            while chunk:
                held.extend(inflate.decompress(chunk))
                chunk = inflate.unused_data
                if inflate.eof:
                    inflate = zlib.decompressobj(GZIP)
            return True
        return False

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("the archive ends inside a record")
                return
        head = bytes(held[:end])
        size = end + 4 + int(fields_of(head)["Content-Length"])
        while len(held) < size + 4:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield head, bytes(held[end + 4 : size])
        del held[: size + 4]


def _chunks(stream) -> Iterator[bytes]:
    while chunk := stream.read(CHUNK):
        yield chunk


def _normalize(source: str, target: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, path), (_, goal) = _place(source), _place(target)
        files.create_dir(goal)
        for batch in batches:
            for name, revisits in zip(batch.column("archive").to_pylist(), batch.column("revisits").to_pylist()):
                first = {r["place"]: r["refers_to"] for r in revisits}
                renewed, start, spans = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream, files.open_output_stream(f"{goal}/{renewed}", compression=None) as out:
                    for place, (head, body) in enumerate(stream_records(_chunks(stream))):
                        if place in first:
                            f = fields_of(head)
                            whole = record("revisit", number(f["WARC-Record-ID"]), f["WARC-Target-URI"], f["WARC-Date"], f["WARC-Payload-Digest"][5:], body[: body.index(b"\r\n\r\n") + 4], refers_to=first[place])
                        else:
                            whole = b"".join((head, b"\r\n\r\n", body, b"\r\n\r\n"))
                        pack = zlib.compressobj(level, wbits=GZIP)
                        member = pack.compress(whole) + pack.flush()
                        out.write(member)
                        spans.append((start, len(member)))
                        start += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([renewed] * len(spans), pa.string()), *(pa.array(x, pa.int64()) for x in zip(*spans))], ["archive", "start", "length"])

    return run


def normalized(manifest: DataFrame, source: str, target: str, least_bytes: int = 0, level: int = 3) -> DataFrame:
    """Rewrite each archive with a member per record; returns the offset index, also kept beside the archives.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest page id stays whole and the others refer to it.
    """
    whole = manifest.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = manifest.join(whole, "payload_digest").where("page_id < refers_to").groupBy("archive").agg(F.collect_list(F.struct("place", "refers_to")).alias("revisits"))
    archives = manifest.select("archive").distinct().join(again, "archive", "left").withColumn("revisits", F.coalesce("revisits", F.array().cast(again.schema["revisits"].dataType)))
    spread = max(1, manifest.select("archive").distinct().count())
    index = archives.repartition(spread, "archive").mapInArrow(_normalize(source, target, level), INDEX)
    index.write.parquet(f"{target}/index")
    return manifest.sparkSession.read.parquet(f"{target}/index")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _place(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for archive, start, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "start", "length"))):
                if archive != name:
                    name, source = archive, files.open_input_file(f"{path}/{archive}")
                head, body = next(stream_records(iter([source.read_at(length, start)])))
                f, http = fields_of(head), body.index(b"\r\n\r\n") + 4
                digest = f["WARC-Payload-Digest"][5:]
                if f["WARC-Type"] == "response" and b32encode(sha1(body[http:]).digest()).decode() != digest:
                    raise ValueError(f"payload of {f['WARC-Record-ID']} does not match its digest")
                rows.append((number(f["WARC-Record-ID"]), int(fields_of(body[:http])["Content-Length"]), digest, f["WARC-Type"], number(f.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 5, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read every record by its offset and check its payload against its digest."""
    return index.mapInArrow(_read(folder), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the work folder, normalize them and read the records back.  Null pages have empty payloads."""
    folder = fresh_dir(pages.sparkSession, "archives")
    manifest = write_streams(pages, f"{folder}/streams")
    return read_records(normalized(manifest, f"{folder}/streams", f"{folder}/records"), f"{folder}/records")
