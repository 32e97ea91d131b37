"""Web pages as WARC records in ZIP packages, read back by ranges without extraction.

A package is a ZIP file with two stored (uncompressed) members: archive/data.warc.gz,
where each record is a gzip member of its own, and indexes/index.cdxj, one JSON line per
record with its place.  The reader finds the members in the central directory, ZIP64
included, and reads only the ranges that it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.groups import join_group_totals
from stratus.llm.storage import locate, new_file
from stratus.session import run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Index lines read at once.
_INDEX_BYTES = 1 << 20


def digest(payload: bytes) -> str:
    """The upper-case base32 SHA-1 that WARC headers carry."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page, url: str, payload: bytes, refers_to=None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A response record, or with `refers_to` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {' '.join((url or 'urn:none').split())}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_package(sink, records: Iterator[tuple[str, bytes]], zip64: bool = True) -> int:
    """Write (key, record) pairs to a package; memory holds one record and the index."""
    lines, at = [], 0
    with zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=zip64) as member:
            for key, data in records:
                data = gzip.compress(data, 1, mtime=0)
                member.write(data)
                lines.append(json.dumps({"key": key, "offset": at, "length": len(data)}))
                at += len(data)
        with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=zip64) as member:
            for line in lines:
                member.write(line.encode() + b"\n")
    return len(lines)


def members(file) -> dict[str, tuple[int, int]]:
    """(offset, size) of the data of each stored member, from the central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the last record may be followed by a 64 KB comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of a central directory: not a ZIP file, or cut short")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        pointer = tail_at + end - 20
        mark, _, at, _ = struct.unpack("<4sIQI", file.read_at(20, pointer))
        if mark != b"PK\x06\x07":
            raise ValueError("no ZIP64 locator")
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        (mark, method, packed, plain, name, extra, comment, local) = struct.unpack_from("<4s6xH8xIIHHH8xI", directory, at)
        if mark != b"PK\x01\x02":
            raise ValueError("broken central directory")
        title = directory[at + 46:at + 46 + name].decode("utf-8")
        field, last = at + 46 + name, at + 46 + name + extra
        while field + 4 <= last:
            kind, long = struct.unpack_from("<HH", directory, field)
            if kind == 1:  # the sizes and the offset that need 64 bits, in this order
                wide = iter(struct.unpack_from(f"<{long // 8}Q", directory, field + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            field += 4 + long
        at = last + comment
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, local + 26))
            found[title] = (local + 30 + own_name + own_extra, plain)
    return found


def read_package(file) -> Iterator[tuple[str, bytes]]:
    """(key, record) of each index line; one record and a piece of the index in memory."""
    places = members(file)
    data, (at, size) = places[DATA][0], places[INDEX]
    rest, end = b"", at + size
    while at < end:
        piece = file.read_at(min(_INDEX_BYTES, end - at), at)
        at += len(piece)
        *lines, rest = (rest + piece).split(b"\n")
        for line in lines:
            entry = json.loads(line)
            yield entry["key"], zlib.decompress(file.read_at(entry["length"], data + entry["offset"]), 31)


def parse(data: bytes) -> dict:
    """type, page, url, refers_to, payload, payload_bytes and payload_digest of a record."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page = headers["WARC-Record-ID"][10:-1]
    found = {"type": headers["WARC-Type"], "page": int(page) if page else None, "url": headers["WARC-Target-URI"],
             "refers_to": None, "payload": payload, "payload_bytes": len(payload)}
    if found["type"] == "revisit":
        size = next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
        found |= {"refers_to": int(headers["WARC-Refers-To"][10:-1]), "payload": None, "payload_bytes": int(size[16:]),
                  "payload_digest": headers["WARC-Payload-Digest"][5:]}
    else:
        found["payload_digest"] = digest(payload)
        if found["payload_digest"] != headers["WARC-Payload-Digest"][5:]:
            raise ValueError(f"record {page}: the payload does not match its digest")
    return found


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page; returns the packages (uri, records).

    Of equal payloads of at least `revisit_bytes` bytes the page with the largest id is
    stored, the others revisit it.  Null pages are empty payloads, null urls urn:none.  A
    page with a null id is stored whole unless another page has its payload.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page"), F.col("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("sha"))
    keys = rows.where(F.octet_length("html") >= revisit_bytes).select("page", "sha")
    stored = join_group_totals(keys, ["sha"], ["page", "sha"], whole=F.max("page"))
    copies = (stored.where(~F.col("page").eqNullSafe(F.col("whole"))).distinct()
              .select(F.col("page").alias("_page"), F.col("sha").alias("_sha"), "whole"))
    marked = (rows.join(copies, F.col("page").eqNullSafe(F.col("_page")) & (F.col("sha") == F.col("_sha")), "left")
              .select("page", "url", "html", "whole"))

    def write(batches):
        def records():
            for batch in batches:
                for k in range(batch.num_rows):
                    page, url, text, whole = (batch.column(c)[k].as_py() for c in range(4))
                    yield str(page), record(page, url, text.encode(), whole)
        found = records()
        first = next(found, None)
        if first is None:
            return
        uri, system, path = new_file(folder, ".wacz")

        def again():
            yield first
            yield from found
        with system.open_output_stream(path) as sink:
            count = write_package(sink, again())
        yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([count])], ["uri", "records"])

    return marked.mapInArrow(write, "uri string, records long").checkpoint()


def read_archives(packages: DataFrame, payload: bool = False) -> DataFrame:
    """One row per record of the packages in column uri; with `payload` its bytes too."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    keys = ["page", "payload_bytes", "payload_digest", "type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    if payload:
        names, keys, kinds = [*names, "payload"], [*keys, "payload"], [*kinds, pa.binary()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in zip(keys, kinds)], names)

    def read(batches):
        for uris in batches:
            for uri in uris.column(0).to_pylist():
                system, path = locate(uri)
                with system.open_input_file(path) as file:
                    rows, held = [], 0
                    for _, data in read_package(file):
                        row = parse(data)
                        held += len(row["payload"] or b"") if payload else 0
                        rows.append({k: row[k] for k in keys})
                        if len(rows) == 5000 or held > 1 << 24:
                            yield batch(rows)
                            rows, held = [], 0
                    yield batch(rows)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (packages.select("uri").repartition(tasks, "uri")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                              "refers_to long" + ", payload binary" * payload))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to packages in the shared folder and read every record back."""
    return read_archives(write_archives(pages, run_dir(pages.sparkSession, "archives")))
