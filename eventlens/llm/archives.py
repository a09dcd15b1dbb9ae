"""Web archives in ZIP packages: writing them, and reading single records by their byte ranges.

A package holds ``archive/data.warc.gz``, WARC records that are compressed one by
one, and ``indexes/index.cdxj``, which tells each record's place; both are stored
in the ZIP as they are.  A reader therefore needs only the ZIP's directory (also
in its ZIP64 form), the index, and the bytes of the records it wants.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.store import written
from eventlens.session import new_run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_BYTES = 100                     # equal payloads shorter than this are stored again
PACKAGE_BYTES = 256 * 1024 * 1024       # compressed records after which a new package begins
RANGE_BYTES = 8 * 1024 * 1024           # records that one read fetches together


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, for a plain path or any URI that Arrow can open."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            "WARC-Target-URI": " ".join(url.split()) if url else None, "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + body + b"\r\n\r\n"


def write_package(out: io.IOBase, records: Iterator[tuple[str, bytes]], most_bytes: int = PACKAGE_BYTES) -> int:
    """Write records ``(id, bytes)`` to one package until it is full or they end; returns how many."""
    index, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for record_id, raw in records:
                packed = gzip.compress(raw, 4, mtime=0)
                data.write(packed)
                index.append(json.dumps({"id": record_id, "offset": at, "length": len(packed)}))
                at += len(packed)
                if at >= most_bytes:
                    break
        package.writestr(INDEX, "\n".join(index))
    return len(index)


def zip_members(read: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """First byte and length of every stored member of a ZIP; ``read(offset, length)`` fetches bytes.

    Compressed members are left out, as their contents have no fixed place.
    """
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20:end - 16] == b"PK\x06\x07":
        far = struct.unpack_from("<Q", tail, end - 12)[0]
        count, length, start = struct.unpack_from("<QQQ", read(far, 56), 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:       # 64-bit values, present only for the fields that are full of ones
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            n_name_here, n_extra_here = struct.unpack("<HH", read(local + 26, 4))
            members[name] = (local + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def range_reader(path: str):
    """``(read, size, file)`` of a file in any store."""
    store, inner = open_store(path)
    held = store.open_input_file(inner)
    return (lambda offset, length: held.read_at(length, offset)), held.size(), held


def record_ranges(path: str, most_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of a package that hold whole records, each of about ``most_bytes``."""
    read, size, held = range_reader(path)
    with held:
        members = zip_members(read, size)
        first, start, end = members[DATA][0], None, None
        for line in read(*members[INDEX]).decode().splitlines():
            entry = json.loads(line)
            if start is not None and entry["offset"] + entry["length"] - start > most_bytes:
                yield first + start, end - start
                start = None
            start = entry["offset"] if start is None else start
            end = entry["offset"] + entry["length"]
        if start is not None:
            yield first + start, end - start


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each compressed record in ``data``."""
    headers = lambda raw: dict(x.split(": ", 1) for x in raw.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
    while data:
        unpack = zlib.decompressobj(zlib.MAX_WBITS | 16)
        raw, data = unpack.decompress(data), unpack.unused_data
        head, _, rest = raw.partition(b"\r\n\r\n")
        warc = headers(head)
        http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
        yield warc, headers(http), payload


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record per row into packages in a new shared folder; returns ``(path, records)``.

    Of equal payloads of at least 100 bytes the one with the smallest id is a
    response and the others are revisits of it; rows without an id are always
    responses.  Null payloads are empty, null URLs are left out of the record.  Every
    attempt of a task writes files of its own, and only those of the attempt that
    counted are in the result, so a lost executor leaves no wrong record behind.
    """
    folder = new_run_dir(pages.sparkSession, "web-archive")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    first = written(rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                    .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(first, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") > F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches):
        store, base = open_store(folder)
        store.create_dir(base)
        name = lambda i: "urn:page:none" if pd.isna(i) else f"urn:page:{int(i)}"
        records = ((name(r.id), record(name(r.id), r.url, r.payload.encode("utf-8", "surrogatepass"), r.digest,
                                       None if pd.isna(r.refers_to) else name(r.refers_to), date))
                   for b in batches for r in b.itertuples(index=False))
        for head in records:
            path = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{base}/{path}") as out:
                n = write_package(out, (x for part in ([head], records) for x in part), package_bytes)
            yield pd.DataFrame({"path": [f"{folder}/{path}"], "records": [n]})

    return written(rows.mapInPandas(write, "path string, records long"), "web-archive-list")


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages listed in column ``path``, spread over tasks by byte ranges.

    ``payload_bytes`` is the length of the full payload, also for revisits;
    ``payload_digest`` is taken from the bytes read, for revisits from their header.
    A response whose bytes don't fit its own digest is an error.
    """
    def ranges(batches):
        for batch in batches:
            for path in batch.path:
                found = list(record_ranges(path))
                yield pd.DataFrame({"path": path, "start": [f[0] for f in found], "length": [f[1] for f in found]})

    def fetch(batches):
        for batch in batches:
            for r in batch.itertuples(index=False):
                read, _, held = range_reader(r.path)
                with held:
                    data = read(r.start, r.length)
                out = []
                for warc, http, payload in parse_records(data):
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {r.path}")
                    out.append((warc["WARC-Record-ID"][1:-1], warc["WARC-Type"], warc.get("WARC-Target-URI"),
                                warc.get("WARC-Refers-To", "<>")[1:-1] or None, int(http["Content-Length"]), digest,
                                payload if payloads else None))
                yield pd.DataFrame(out, columns=["record_id", "record_type", "url", "refers_to", "payload_bytes",
                                                 "payload_digest", "payload"])

    places = written(packages.select("path").mapInPandas(ranges, "path string, start long, length long"), "record-ranges")
    # The rows are tiny but stand for much data, so their number of tasks is set, not left to their size.
    n = places.count()
    return places.repartition(max(1, min(n, 1_000), n // 16), "path", "start").mapInPandas(
        fetch, "record_id string, record_type string, url string, refers_to string, payload_bytes long, "
               "payload_digest string, payload binary")
