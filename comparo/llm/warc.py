"""Web archives (WARC 1.1): a writer with revisit records, and a reader that
splits large archives over tasks.

Every record is a gzip member of its own. A reading task gets a byte range,
looks for the gzip magic in it, and accepts a place only if a WARC header can
be decoded there. A record belongs to the range in which it starts, so each is
read exactly once, however the file is cut.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comparo.functions.staging import spread, stage
from comparo.llm.storage import open_file, write_file
from comparo.llm.text import arrow_rows, utf8

GZIP_MAGIC = b"\x1f\x8b\x08"
#: Shorter payloads cost less than a reference to an equal one.
LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 << 20
SPLIT_BYTES = 16 << 20
_READ = 1 << 20
_NEXT = 1 << 14

RECORDS = "path string, offset long, record_id string, record_type string, target_uri string, refers_to string, date string, payload_digest string, payload_bytes long, payload binary"


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member: a response, or a revisit that refers to an equal page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"\s", lambda m: "%%%02X" % (ord(m[0]) & 255), url)
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, date: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page to archives in ``folder``; returns the archives
    ``(path, bytes)``.

    Of pages with equal payloads of at least 100 bytes the one with the
    smallest id is the response and the others revisit it. A null page is an
    empty payload; pages without an id, and rows that repeat the id of the
    response, are responses.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), html.alias("html")).withColumn("digest", F.sha2("html", 256))
    # Only ids and digests are compared; the pages themselves stay where they are read.
    large = stage(rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest"), "payloads")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = stage(large.join(first, "digest").where("page_id != refers_to").distinct(), "revisits")
    schema = pa.schema([("path", pa.string()), ("bytes", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part, held = TaskContext.get().partitionId(), 0, bytearray()

        def close() -> pa.RecordBatch:
            return arrow_rows(schema, [[write_file(folder, f"{task:06d}-{part:04d}.warc.gz", bytes(held))], [len(held)]])

        for b in batches:
            columns = [b.column(c).to_pylist() for c in ("page_id", "url", "digest", "refers_to")]
            for payload, page_id, url, digest, refers_to in zip(utf8(b.column("html")), *columns):
                held += record(page_id, url, date, payload, digest, refers_to)
                if len(held) >= archive_bytes:
                    yield close()
                    part, held = part + 1, bytearray()
        if held:
            yield close()

    return stage(rows.join(revisits, ["page_id", "digest"], "left").mapInArrow(run, "path string, bytes long"), "archives")


class _Window:
    """The part of a file that is being looked at."""

    def __init__(self, file: pa.NativeFile, start: int):
        file.seek(start)
        self.file, self.base, self.data = file, start, b""

    def more(self) -> bool:
        read = self.file.read(_READ)
        self.data += read
        return bool(read)

    def drop(self, before: int) -> None:
        """Forget what lies before offset ``before`` once it is worth it."""
        if before - self.base > _READ:
            self.data, self.base = self.data[before - self.base :], before


def _member(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The WARC record whose gzip member starts at ``at``, and where it ends;
    None if there is none or it is cut off."""
    unpacker, out, seen = zlib.decompressobj(31), bytearray(), at - window.base
    while not unpacker.eof:
        if seen >= len(window.data) and not window.more():
            return None
        piece = window.data[seen : seen + _NEXT]
        try:
            out += unpacker.decompress(piece)
        except zlib.error:
            return None
        if len(out) >= 7 and not out.startswith(b"WARC/1."):
            return None
        seen += len(piece)
    return (bytes(out), window.base + seen - len(unpacker.unused_data)) if out.startswith(b"WARC/1.") else None


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of the records that start from ``start`` to before ``end``."""
    window, at = _Window(file, start), start
    while at < end:
        found = window.data.find(GZIP_MAGIC, at - window.base)
        if found < 0:
            at = max(at, window.base + len(window.data) - 2)  # the magic may be cut
            window.drop(at)
            if not window.more():
                return
            continue
        at = window.base + found
        if at >= end:
            return
        if member := _member(window, at):
            yield at, member[0]
            at = member[1]
        else:
            at += 1
        window.drop(at)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse(content: bytes) -> tuple:
    """The columns of ``RECORDS`` from ``record_id`` on. The payload of an HTTP
    record is its body; a revisit has none, only the size its headers give."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if fields.get("warc-type") == "revisit":
            said = _fields(http).get("content-length", "")
            payload, size = None, int(said) if said.isdigit() else None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return (*(fields.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-date")), digest, size, payload)


def records(content: bytes) -> Iterator[bytes]:
    """The records of one gzip member, which most writers give one each."""
    while content.startswith(b"WARC/1."):
        head = content.partition(b"\r\n\r\n")[0]
        length = _fields(head).get("content-length", "")
        end = len(head) + 4 + int(length) if length.isdigit() else len(content)
        yield content[:end]
        content = content[end:].lstrip(b"\r\n")


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives ``(path, bytes)``, with the columns of
    ``RECORDS``. Bytes that are no complete record are passed over."""
    names = [c.split(" ")[0] for c in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[c.split(" ")[1]]) for n, c in zip(names, RECORDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(b.column("path").to_pylist(), b.column("start").to_pylist()):
                rows, held = [], 0
                with open_file(path) as f:
                    for offset, content in members(f, start, start + split_bytes):
                        rows += [(path, offset, *parse(record)) for record in records(content)]
                        held += len(content)
                        if held >= _READ * 8:
                            yield arrow_rows(schema, zip(*rows))
                            rows, held = [], 0
                if rows:
                    yield arrow_rows(schema, zip(*rows))

    ranges = archives.where("bytes > 0").select("path", F.explode(F.expr(f"sequence(0L, bytes - 1, {split_bytes}L)")).alias("start"))
    return spread(ranges).mapInArrow(run, RECORDS)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, bytes)`` of the archives in a folder; their content is not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", F.col("length").alias("bytes"))


def page_number(record_id: Column) -> Column:
    """The page id in the record ids that ``write_warc`` gives."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
