"""Web archives: WARC records packaged in ZIP files, written and read back by many tasks.

A package holds one stored member with compressed WARC records and one stored member with
an index of their offsets.  The reader never unpacks a package.  It finds the central
directory from the file's end, also where sizes need ZIP64, reads the index, and then reads
the byte range of one record after the other.

Each task writes packages of its own, with unique names, and reports them when they are
complete.  A package of a task that failed is reported by nobody, so nobody reads it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.session import materialize, run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
LEAST_SHARED = 100


def _opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def warc_record(key: object, url: str | None, payload: bytes, digest: str, refers_to: object = None, revisit: bool = False) -> bytes:
    """One WARC record, compressed on its own.  A revisit names the record that holds its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if key is None else key}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parsed_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed WARC record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member of a ZIP file, from its central directory."""
    file.seek(max(0, size - 66_000))
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory: not a ZIP file, or not complete")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = tail[end - 20 : end]
    if locator[:4] == b"PK\x06\x07":  # ZIP64 has its own end record with wide fields
        file.seek(struct.unpack("<Q", locator[8:16])[0])
        count, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, whole, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        header, = struct.unpack("<I", directory[at + 42 : at + 46])
        wide, more = directory[at + 46 + name : at + 46 + name + extra], []
        while len(wide) >= 4:
            kind, n = struct.unpack("<HH", wide[:4])
            if kind == 1:
                more = list(struct.unpack(f"<{n // 8}Q", wide[4 : 4 + n // 8 * 8]))
            wide = wide[4 + n :]
        whole, packed, header = (more.pop(0) if x == 0xFFFFFFFF and more else x for x in (whole, packed, header))
        if method == 0:
            file.seek(header)
            members[directory[at + 46 : at + 46 + name].decode()] = header + 30 + sum(struct.unpack("<HH", file.read(30)[26:30])), packed
        at += 46 + name + extra + comment
    return members


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", least_shared: int = LEAST_SHARED, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Writes a WARC record for every row into packages under ``folder``; returns (path, size, records).

    Of rows with equal payloads of at least ``least_shared`` bytes, the one with the smallest key is
    a response and the others are revisits that refer to it; rows that repeat its key are responses
    too.  Null payloads are empty.  Rows with a
    null key are responses.  ``folder`` is one that all executors reach, and new.
    """
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = pages.filter(F.col("key").isNotNull() & (F.octet_length("payload") >= least_shared)).groupBy("digest").agg(F.min("key").alias("original"), F.count("*").alias("n"))
    shared, _ = materialize(shared.filter("n > 1").drop("n"), "shared-payloads")
    records = pages.join(shared, "digest", "left").select("key", "url", "payload", "digest", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _opened(folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with files.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < package_bytes:
                        k, link, payload, digest, original = row
                        again = original is not None and k is not None and k != original
                        record = warc_record(k, link, payload, digest, original, again)
                        data.write(record)
                        index.append(json.dumps({"url": link, "offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name.rpartition('/')[2]}"], "size": pa.array([files.get_file_info(name).size], pa.int64()), "records": pa.array([len(index)], pa.int64())})

    return materialize(records.mapInArrow(write, "path string, size long, records long"), "packages")[0]


def read_archives(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """Every record of the packages (path, size): record_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload.  A revisit has no payload of its own; its length and digest are those of
    the payload that it refers to.  A payload that doesn't match its digest raises an error."""
    schema = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"

    def page(field: str | None) -> str | None:
        return field[len("<urn:page:") : -1] or None if field else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, size in ((p, n) for batch in batches for p, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            files, name = _opened(path)
            with files.open_input_file(name) as file:
                members = stored_members(file, size)
                start, length = members[INDEX]
                file.seek(start)
                index, data = [json.loads(line) for line in file.read(length).splitlines()], members[DATA][0]
                for lo in range(0, len(index), 256):
                    out = []
                    for entry in index[lo : lo + 256]:
                        file.seek(data + entry["offset"])
                        fields, payload = parsed_record(file.read(entry["length"]))
                        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record at {entry['offset']} of {path}")
                        out.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, page(fields.get("WARC-Refers-To")), int(fields["WARC-Payload-Length"]), digest, payload if kind == "response" else None))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()))], ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return packages.select("path", "size").repartition(max(1, packages.count()), "path").mapInArrow(read, schema)


def new_archive_folder(spark: SparkSession) -> str:
    return run_dir(spark, "archives")
