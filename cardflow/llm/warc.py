"""Convert legacy ARC web archives to WARC 1.1, and read WARC archives.

An ARC file starts with a ``filedesc:`` record that names its version.  Version 1
records have a line of five fields, version 2 records one of ten; the last is the length of what follows.
The converter gives each record what WARC asks for and ARC lacks: an
identifier, an ISO timestamp, a record type and SHA-1 digests.  Later copies of a payload can
refer to one response instead of holding it again.

Archives are rows with a binary ``content`` of bounded size, so that any storage Spark
reaches can hold them; ``spark.read.format("binaryFile")`` gives such rows for ARC files, and
the contents written one after the other are a ``.warc.gz`` file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import fits_broadcast
from cardflow.session import checkpointed

from .common import slices, stored

# The fields of a record's line in each ARC version.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
_HTTP_HEAD = re.compile(rb"HTTP/\d\.\d \d{3}.*?\r?\n\r?\n", re.S)
_ARCHIVE_BYTES = 16 << 20
_READ_BYTES = 16 << 10
_SALTS = 16


def _members(content: bytes) -> Iterator[tuple[bytes, str | None]]:
    """What each gzip member holds; for a damaged one, as much as can be read and what is wrong, and then no more."""
    at = 0
    while at < len(content):
        start, unpack, parts, damage = at, zlib.decompressobj(31), [], None
        while not unpack.eof and not damage:
            piece = content[at:at + _READ_BYTES]
            try:
                parts.append(unpack.decompress(piece))
            except zlib.error as error:
                damage = f"damaged gzip member at byte {start}: {error}"
            if not piece:
                damage = f"the archive ends within the gzip member at byte {start}"
            at += len(piece) - len(unpack.unused_data)
        yield b"".join(parts), damage
        if damage:
            return


def parse_arc(content: bytes) -> Iterator[dict[str, object]]:
    """The records after the ``filedesc:`` record that begins an ARC file (plain or gzip), with their ``block``.

    A file that ends within a record gives that record as far as it goes, marked ``truncated``.  Where a
    file is damaged, a ``ValueError`` follows the records before the damage.
    """
    damage = None
    if content[:2] == b"\x1f\x8b":
        members = list(_members(content))
        content, damage = b"".join(m for m, _ in members), members[-1][1]
    at, fields, first = 0, ARC_FIELDS["1"], True
    while at < len(content):
        if content[at:at + 1] in (b"\n", b"\r"):  # records are set apart by a line break
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        values = line.split(" ")
        described, first = first and line.startswith("filedesc:"), False  # later on it is a page's address
        names = ARC_FIELDS["2"] if described and len(values) >= 10 else ARC_FIELDS["1"] if described else fields
        if end < 0 or len(values) < len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC record line at byte {at}: {line[:80]!r}")
        extra = len(values) - len(names)  # a URL may hold spaces that were never encoded
        record: dict[str, object] = dict(zip(names, ["%20".join(values[:extra + 1]), *values[extra + 1:]]))
        block = content[end + 1:end + 1 + int(values[-1])]
        at = end + 1 + int(values[-1])
        if described:
            version = block.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version[:10]!r}")
            fields = ARC_FIELDS[version]
        else:
            yield record | {"block": block, "truncated": len(block) < int(values[-1])}
    if damage:
        raise ValueError(damage)


def iso_date(arc_date: str) -> str | None:
    """``YYYYMMDDhhmmss`` (missing end: zeros, or 1 for month and day) as an ISO timestamp; None if it is no date."""
    try:
        return datetime.strptime(arc_date[:14] + "00000101000000"[len(arc_date[:14]):], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def read_arc(archives: DataFrame) -> DataFrame:
    """``url, ip, date, type, head, payload, truncated, damage, digest``: the records of ARC archives (``content``).

    ``head`` is the HTTP head of the block, empty if it has none; ``payload`` is the rest and
    ``digest`` its SHA-1 in lower-case hex.  NULL and empty archives have no records.  A damaged archive
    gives the records before the damage and one row that has only ``damage``: what is wrong, and where.
    """
    names = ["url", "ip", "date", "type", "head", "payload", "truncated", "damage"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 4 + [pa.binary()] * 2 + [pa.bool_(), pa.string()]
        for b in slices(batches, 1):
            rows = []
            try:
                for r in parse_arc(b.column(0)[0].as_py() or b""):
                    found = _HTTP_HEAD.match(r["block"])
                    head = found[0] if found else b""
                    rows.append((r["url"], r["ip"], iso_date(r["date"]), r["type"], head, r["block"][len(head):], r["truncated"], None))
            except ValueError as error:
                rows.append((*[None] * 7, str(error)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    found = archives.select(F.col("content").cast("binary").alias("content")).mapInArrow(run, "url string, ip string, date string, type string, head binary, payload binary, truncated boolean, damage string")
    return found.withColumn("digest", F.sha1("payload"))


def choose_responses(records: DataFrame, order: F.Column, least_bytes: int = 1000) -> DataFrame:
    """``records`` with ``number``, and ``original``: for later copies of a payload, the record that holds it.

    Of records with equal payloads of ``least_bytes`` and more, the one with the largest ``order`` (then
    ``number``) keeps its payload; ``original`` is NULL for it and for all shorter payloads.  The choice is
    made on digests alone: a payload with very many copies is one row.  Rows with ``damage`` are no records and are left out.
    """
    rows = stored(records.where("damage is null").drop("damage").withColumns({"number": F.monotonically_increasing_id(), "order": order}), "arc-records")
    long = rows.where(F.length("payload") >= least_bytes)
    copied = long.groupBy("digest").agg(F.max(F.struct("order", "number", "url", "date")).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copied = checkpointed(copied)
    if fits_broadcast(copied):
        joined = rows.join(F.broadcast(copied), "digest", "left")
    else:  # the copies of one payload are dealt to several tasks
        salted = copied.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        joined = rows.withColumn("salt", F.pmod("number", F.lit(_SALTS)).cast("int")).join(salted, ["digest", "salt"], "left").drop("salt")
    is_copy = (F.length("payload") >= least_bytes) & (F.col("original.number") != F.col("number"))
    return joined.withColumn("original", F.when(is_copy, F.col("original"))).drop("order")


def record_id(url: str | None, date: str | None, number: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{number} {date} {url}')}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(r: dict) -> bytes:
    """One WARC record: a response or, without an HTTP head, a resource; a revisit if ``original`` is set."""
    original, head, payload = r["original"], r["head"], r["payload"]
    block = head if original else head + payload
    fields = {
        "WARC-Type": "revisit" if original else "response" if head else "resource",
        "WARC-Record-ID": record_id(r["url"], r["date"], r["number"]),
        "WARC-Date": r["date"] or "1970-01-01T00:00:00Z",
        "WARC-Target-URI": r["url"],
        "WARC-IP-Address": r["ip"] if r["ip"] and r["ip"] != "0.0.0.0" else None,
        "WARC-Payload-Digest": _sha1(payload),
        "WARC-Block-Digest": _sha1(block),
        "WARC-Truncated": "unspecified" if r["truncated"] else None,
        "Content-Type": "application/http; msgtype=response" if head else r["type"],
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(original["url"], original["date"], original["number"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "Payload-Length": len(payload),
        }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def write_warc(records: DataFrame) -> DataFrame:
    """``content``: WARC archives of about 16 MB, each record a gzip member of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for b in slices(batches, 64):
            for r in b.to_pylist():
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                members.append(pack.compress(warc_record(r)) + pack.flush())
                size += len(members[-1])
                if size >= _ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["content"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["content"])

    return records.select("url", "ip", "date", "type", "head", "payload", "truncated", "number", "original").mapInArrow(run, "content binary")


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of a WARC archive of gzip members.

    Where an archive is damaged, a ``ValueError`` follows the records before the damage.
    """
    for record, damage in _members(content):
        if damage:
            raise ValueError(damage)
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
        if not fields.get("content-length", "").isdigit():
            raise ValueError(f"no length in the record that begins {record[:60]!r}")
        yield fields, rest[:int(fields["content-length"])]


def read_warc(archives: DataFrame) -> DataFrame:
    """``record_type, record_id, url, date, payload_digest, payload_bytes, refers_to_url, damage`` of each record.

    The digest is bare lower-case hex.  Both it and the length are those of the full payload, also where a revisit
    leaves it out.  ``damage`` is set for a payload that does not fit its digest, and in a row of its own where
    the rest of an archive can't be read.
    """
    names = ["record_type", "record_id", "url", "date", "payload_digest", "payload_bytes", "refers_to_url", "damage"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            rows = []
            try:
                for f, block in parse_warc(b.column(0)[0].as_py() or b""):
                    found = _HTTP_HEAD.match(block) if f.get("content-type", "").startswith("application/http") else None
                    payload = block[found.end():] if found else block
                    digest, size = f.get("warc-payload-digest") or _sha1(payload), int(f.get("payload-length", len(payload)))
                    damage = "payload does not fit its digest" if f["warc-type"] != "revisit" and _sha1(payload) != digest else None
                    hexed = base64.b32decode(digest.removeprefix("sha1:")).hex()
                    rows.append((f["warc-type"], f["warc-record-id"], f.get("warc-target-uri"), f["warc-date"], hexed, size, f.get("warc-refers-to-target-uri"), damage))
            except ValueError as error:
                rows.append((*[None] * 7, str(error)))
            if rows:
                kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    schema = "record_type string, record_id string, url string, date string, payload_digest string, payload_bytes long, refers_to_url string, damage string"
    return archives.select("content").mapInArrow(run, schema)
