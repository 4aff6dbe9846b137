"""Web archives (WARC) with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so that a record can be read
by its byte range.  Of pages with one payload, the one with the smallest id is stored as a
response and the others as revisits that refer to it.

The index has one line per capture, keyed by the URL with its host reversed, so that the pages
of a site stand together.  Sorted lines are stored in compressed blocks; a sparse directory
holds the first and last key of each block.  A look-up reads the directory rows that span a
key, then one block, searches its lines by halving and reads the record's byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.staging import Staging
from tradeflow.llm.words import for_python

#: Captures per compressed index block, and bytes after which a task begins a new archive.
BLOCK, ARCHIVE = 1000, 1 << 30
CAPTURES = "key string, page_id long, file string, begin long, size long"
DIRECTORY = "first string, last string, file string, begin long, size long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")
_NAME = "urn:x-page:"


def url_key(url: str | None) -> str:
    """``url`` without scheme, its host reversed: ``org,example,www)/path?query``."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return quote(url or "", safe="")
    return quote(f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe=",)/?&=:%")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(row_key: int, page_id: int | None) -> str:
    """The name of a record, which is its own even where page ids are null or repeat."""
    return f"{_NAME}{row_key}:{'' if page_id is None else page_id}"


def _page_id(name: str) -> int | None:
    """The page id in a record's ``<name>``."""
    page = name[:-1].rpartition(":")[2]
    return int(page) if page else None


def record(name: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{name}>", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORDS`` from the bytes of one record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    stored = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    refers = fields.get("WARC-Refers-To")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": len(payload) if refers is None else int(stored["Content-Length"]),
            "payload_digest": digest(payload) if refers is None else fields["WARC-Payload-Digest"][5:],
            "record_type": fields["WARC-Type"], "refers_to": _page_id(refers) if refers else None,
            "payload": payload if refers is None else None}


class _Members:
    """Gzip members appended to files of a shared folder; each keeps its byte range.

    File names are new for every attempt of a task, so a repeated task never writes into the
    files of an earlier one.
    """

    def __init__(self, folder: str, kind: str):
        self._system, self._path = fs.FileSystem.from_uri(folder)
        self._system.create_dir(self._path)
        self._kind, self._file, self.name, self._at = kind, None, "", 0

    def append(self, data: bytes) -> tuple[str, int, int]:
        if self._file is None or self._at >= ARCHIVE:
            self.close()
            self.name, self._at = f"{uuid.uuid4().hex}.{self._kind}.gz", 0
            self._file = self._system.open_output_stream(f"{self._path}/{self.name}", compression=None)
        member = gzip.compress(data, 6, mtime=0)
        place = (self.name, self._at, len(member))
        self._file.write(member)
        self._at += len(member)
        return place

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None


class _Ranges:
    """Byte ranges of files in a shared folder, with the last file kept open."""

    def __init__(self, folder: str):
        self._system, self._path = fs.FileSystem.from_uri(folder)
        self._open: dict[str, object] = {}

    def read(self, name: str, begin: int, size: int) -> bytes:
        if name not in self._open:
            if len(self._open) >= 64:
                self._open.pop(next(iter(self._open))).close()
            self._open[name] = self._system.open_input_file(f"{self._path}/{name}")
        return gzip.decompress(self._open[name].read_at(size, begin))


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _payload_owners(pages: DataFrame) -> DataFrame:
    """``row_key`` with ``owner_key`` and ``owner_id``: the page of the smallest id with an equal payload."""
    prints = pages.select("row_key", "page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("print"))
    least = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row_key")).alias("owner")
    return (prints.join(prints.groupBy("print").agg(least), "print")
            .select("row_key", F.col("owner.row_key").alias("owner_key"), F.col("owner.page_id").alias("owner_id")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``row_key``, ``page_id``, ``url``, ``html``) as archives; one ``CAPTURES`` row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Members(folder, "warc")
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = []
                for key, page, url, html, owner, owner_id in zip(*(c.to_pylist() for c in batch.slice(start, 200).columns)):
                    data = record(_name(key, page), url, (html or "").encode(),
                                  None if owner == key else _name(owner, owner_id))
                    rows.append((url_key(url), page, *out.append(data)))
                yield _rows(rows, ["key", "page_id", "file", "begin", "size"],
                            [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])
        out.close()

    return (for_python(pages).join(_payload_owners(pages), "row_key")
            .select("row_key", "page_id", "url", "html", "owner_key", "owner_id").mapInArrow(run, CAPTURES))


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted capture lines in compressed blocks; one ``DIRECTORY`` row per block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, lines = _Members(folder, "index"), []

        def block() -> pa.RecordBatch:
            place = out.append("\n".join("\t".join(map(str, line)) for line in lines).encode())
            return _rows([(lines[0][0], lines[-1][0], *place)], ["first", "last", "file", "begin", "size"],
                         [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()])

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(line)
                if len(lines) == BLOCK:
                    yield block()
                    lines = []
        if lines:
            yield block()
        out.close()

    return captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(run, DIRECTORY)


def read_captures(blocks: DataFrame, folder: str, keys: list[str] | None = None) -> DataFrame:
    """The records of index ``blocks``: all of them, or those with one of the sorted ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = _Ranges(folder)
        for batch in batches:
            for place in zip(*(batch.column(c).to_pylist() for c in ("file", "begin", "size"))):
                lines = [line.split("\t") for line in ranges.read(*place).decode().split("\n")]
                if keys is not None:
                    found = []
                    for key in keys:
                        at = bisect_left(lines, key, key=lambda line: line[0])
                        while at < len(lines) and lines[at][0] == key:
                            found.append(lines[at])
                            at += 1
                    lines = found
                for start in range(0, len(lines), 200):
                    rows = [parse_record(ranges.read(file, int(begin), int(size)))
                            for _, _, file, begin, size in lines[start:start + 200]]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    return blocks.mapInArrow(run, RECORDS)


class Archive:
    """Archived pages with their index, in a folder that the whole cluster shares."""

    def __init__(self, pages: DataFrame, stored: bool = False):
        """Archive ``pages``; null urls and texts are empty, other columns are ignored.

        ``stored`` says that ``pages`` has each row of some files once, which saves a copy (see ``Staging.keyed``).
        """
        staging = Staging(pages.sparkSession, "archive")
        self.folder = f"{staging.folder}/warc"
        captures = staging.keep(write_archives(staging.keyed(pages.select("page_id", "url", "html"), stored), self.folder), "captures")
        self.directory = staging.keep(write_index(captures, self.folder), "directory")

    def records(self) -> DataFrame:
        """Every record, read back block by block."""
        # A given count keeps adaptive execution from merging the few, small directory rows into one task.
        tasks = int(self.directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return read_captures(self.directory.repartition(tasks, "first", "last", "begin"), self.folder)

    def find(self, urls: list[str]) -> DataFrame:
        """The records of the given pages."""
        keys = sorted({url_key(url) for url in urls})
        spans = [(F.col("first") <= key) & (F.col("last") >= key) for key in keys]
        wanted = F.lit(False)
        for span in spans:
            wanted = wanted | span
        return read_captures(self.directory.where(wanted), self.folder, keys)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record tells it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return Archive(pages, stored=True).records().drop("url", "payload")
