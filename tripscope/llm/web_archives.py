"""Web archives: WARC records in ZIP packages, written and range-read by Spark tasks.

A package is a ZIP file with a stored member ``archive/data.warc.gz``, in which
every record is a gzip member of its own, and a stored index of their places.
A reader finds both through the ZIP directory and reads single records in
place, without unpacking anything.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.tables import saved
from tripscope.session import new_run_folder

PACKAGE_BYTES = 256 << 20
LEAST_REVISIT_BYTES = 1000
DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF
RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


# -- records ---------------------------------------------------------------


def header_block(first: str, fields: dict[str, object]) -> bytes:
    """A header with its first line; fields without a value are left out, and line breaks in values become spaces."""
    lines = [first, *(f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC response with its HTTP header and payload, or a revisit that has only the header."""
    http = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    return header_block("WARC/1.1", fields) + body + b"\r\n\r\n"


def fields_of(block: bytes) -> dict[str, str]:
    """The fields of a header block by lower-case name."""
    lines = (line.partition(":") for line in block.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines if name}


def parse_record(data: bytes) -> dict:
    """A record as a row of ``RECORDS``; a payload that does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields_of(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:>" else None
    digest, revisit = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of record {warc['warc-record-id']} does not match its digest")
    return {
        "page_id": number(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "record_type": warc["warc-type"],
        "refers_to": number(warc.get("warc-refers-to")),
        "payload_bytes": int(fields_of(http)["content-length"]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


# -- packages --------------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """Where a stored member of a ZIP file begins, and its length."""

    begin: int
    length: int


def read_at(file, begin: int, length: int) -> bytes:
    """``length`` bytes of an open file from ``begin`` on."""
    file.seek(begin)
    return file.read(length)


def stored_members(file, size: int) -> dict[str, Member]:
    """The members of a ZIP file that lie in it as they are, from its central directory.

    Values that do not fit the directory's 32-bit fields are taken from the
    ZIP64 end record and extra fields.
    """
    tail_begin = max(0, size - 22 - FULL16 - 20)
    tail = read_at(file, tail_begin, size - tail_begin)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    count, length, begin = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, begin = struct.unpack_from("<QQQ", read_at(file, wide, 56), 32)
    directory, at, members = read_at(file, begin, length), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (local,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + names].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand only for the fields that are full
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == FULL32 else full
                packed = next(values) if packed == FULL32 else packed
                local = next(values) if local == FULL32 else local
            extra = extra[4 + n :]
        if method == 0:
            local_names, local_extras = struct.unpack("<HH", read_at(file, local + 26, 4))
            members[name] = Member(local + 30 + local_names + local_extras, full)
        at += 46 + names + extras + comment
    return members


def read_package(file, size: int) -> Iterator[dict]:
    """The records of a package, each read by its place in the index."""
    members = stored_members(file, size)
    data, index = members[DATA], members[INDEX]
    for line in read_at(file, index.begin, index.length).splitlines():
        place = json.loads(line)
        yield parse_record(gzip.decompress(read_at(file, data.begin + place["offset"], place["length"])))


def _writer(folder: str, date: str, package_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for part in range(0, batch.num_rows, 500) for row in batch.slice(part, 500).to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{root}/{uuid.uuid4().hex}.wacz"  # a task that runs again writes files of its own
            places, at, records = [], 0, 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as package:
                with package.open(DATA, "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        payload = (row["html"] or "").encode()
                        packed = gzip.compress(record(row["page_id"], row["url"], payload, row["refers_to"], date), 4, mtime=0)
                        member.write(packed)
                        places.append(json.dumps({"offset": at, "length": len(packed)}))
                        at, records = at + len(packed), records + 1
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(places))
            yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])

    return write


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` as packages below ``folder``; gives ``path, records`` of each.

    ``folder`` must be shared by all executors.  A new package begins once one
    holds ``package_bytes``.  Files of tasks that failed are in no row.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", "html", "refers_to")
    return saved(rows.mapInArrow(_writer(folder, date, package_bytes), "path string, records long"), "web-packages")


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for row in read_package(file, file.size()):
                        rows.append(row)
                        held += row["payload_bytes"]
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return read


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages in ``packages`` (``path``), one task for each package."""
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(_reader(folder), schema)


def refer_copies(pages: DataFrame) -> DataFrame:
    """``pages`` plus ``refers_to``: for a copy of a payload of at least 1,000 bytes, the largest ``page_id`` that has it.

    It is null for the page referred to, for single and for smaller payloads,
    and for pages without an id.  A null page counts as empty.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    large = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
    copied = large.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    joined = pages.join(saved(copied.select("digest", "last"), "web-copies"), "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("page_id") < F.col("last"), F.col("last")))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write every page to web archives, then read the records back: type, size and digest of each.

    Repeated rows each have a record; of copies that share the largest id, all are responses.
    """
    folder = new_run_folder(pages.sparkSession, "web-archives")
    records = read_packages(write_packages(refer_copies(pages), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
