"""Web archives: a writer for tables of pages, and a Spark data source for WARC files.

Archives are WARC/1.1 files of one gzip member per record.  Each member carries
its compressed length in an extra header field, so a reader can pass over a record
without inflating it.  A page whose payload equals another's is a ``revisit``
record, which names the ``response`` record that holds the payload.

The data source ``warc`` plans one partition per file.  Comparisons of record
headers with constants are pushed into the reader: it inflates a record's first
bytes, parses the headers, and leaves the payload alone unless the record is
wanted.  With the option ``payload`` set to ``false`` no payload is decoded at all.

Writing tasks name their files anew for each attempt, and the archive's manifest
lists those of the attempts that counted, so a repeated task leaves no second copy
in the archive.  Folders can be on any file system that PyArrow opens.

Defined results for odd rows: a null payload is empty, a null or empty address is
left out and read as null; pages with equal payloads and equal ids are one
response and its revisits, and pages with a null id are responses.  Reading an archive
file that ends within a record fails with an error that names the file and the place.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith

from lineworks.llm.storage import stored

ID_PREFIX = "urn:x-page:"
FIRST_BYTES = 4096
BATCH_BYTES = 8 << 20

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "refers_to string, payload_length long, payload binary"
)
#: Columns that are WARC headers, and the header's name.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_ARROW_SCHEMA = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_length", pa.int64()), ("payload", pa.binary())])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    """A gzip member with its whole length in the extra field ``SL``."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    tail = struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    length = 10 + 2 + 12 + len(body) + len(tail)
    return struct.pack("<BBBBIBBH2sHQ", 0x1F, 0x8B, 8, 4, 0, 0, 255, 12, b"SL", 8, length) + body + tail


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": payload_digest(payload),
        "WARC-Refers-To": "" if refers_to is None else f"<{ID_PREFIX}{refers_to}>",
        "WARC-Profile": "" if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of all pages in a new folder.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest id is the response and the others are revisits.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        path, out, count = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                out = out or system.open_output_stream(path, compression=None)
                out.write(gzip_member(record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "records": [count]})

    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    repeated = stored(
        pages.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    refers_to = F.when(F.col("page_id") < F.col("kept"), F.col("kept")).alias("refers_to")
    pages.join(repeated, "digest", "left").select("page_id", "url", "html", refers_to).mapInArrow(run, "file string, records long").write.parquet(f"{folder}/manifest")


@dataclass
class WarcFile(InputPartition):
    path: str


def _members(stream: pa.NativeFile, size: int) -> Iterator[tuple[int, bytes]]:
    """Place and first bytes of each gzip member; one without a length is inflated to find its end."""
    at = 0
    while at < size:
        stream.seek(at)
        start = stream.read(FIRST_BYTES)
        if len(start) < 24:  # shorter than any member
            raise EOFError(at)
        length = struct.unpack("<Q", start[16:24])[0] if start[3] & 4 and start[12:14] == b"SL" else 0
        if at + length > size:
            raise EOFError(at)
        yield at, start
        if length:
            at += length
            continue
        inflater, chunk = zlib.decompressobj(31), start
        read = 0
        while not inflater.eof:
            if not chunk:
                raise EOFError(at)
            read += len(chunk)
            inflater.decompress(chunk)
            chunk = b"" if inflater.eof else stream.read(1 << 20)
        at += read - len(inflater.unused_data)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs if k}


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = getattr(f, "attribute", (None,))[0]
            if column in HEADERS and isinstance(f, EqualTo | In):
                self.tests.append((column, "in", tuple(f.value) if isinstance(f, In) else (f.value,)))
            elif column in HEADERS and isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", (f.value,)))
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        """One partition per file of the manifest, or per archive file in the folder if it has none."""
        system, root = _open(self.folder)
        if system.get_file_info(f"{root}/manifest").type == fs.FileType.Directory:
            files = pq.read_table(f"{root}/manifest", filesystem=system, columns=["file"]).column("file").to_pylist()
        else:
            found = system.get_file_info(fs.FileSelector(root, recursive=True))
            files = [x.path for x in found if x.path.endswith(".warc.gz")]
        return [WarcFile(x) for x in sorted(files)]

    def _wanted(self, row: dict[str, str | None]) -> bool:
        for column, kind, values in self.tests:
            value = row[column]
            if value is None or (value not in values if kind == "in" else not value.startswith(values[0])):
                return False
        return True

    def _row(self, stream: pa.NativeFile, at: int, start: bytes) -> dict | None:
        inflater = zlib.decompressobj(31)
        data, waiting = inflater.decompress(start, FIRST_BYTES), at + len(start)

        def more(limit: int) -> bytes:
            nonlocal waiting
            if inflater.unconsumed_tail:
                return inflater.decompress(inflater.unconsumed_tail, limit)
            stream.seek(waiting)
            chunk = stream.read(limit)
            if not chunk:
                raise EOFError(at)
            waiting += len(chunk)
            return inflater.decompress(chunk, limit)

        while b"\r\n\r\n" not in data and not inflater.eof:
            data += more(FIRST_BYTES)
        head, _, block = data.partition(b"\r\n\r\n")
        headers = _headers(head)
        row = {c: (headers.get(h) or "").strip("<>") or None for c, h in HEADERS.items()}
        if not self._wanted(row):
            return None
        length = int(headers.get("content-length", 0))
        is_http = headers.get("content-type", "").startswith("application/http")
        rest = [block]
        got = len(block)
        while is_http and b"\r\n\r\n" not in b"".join(rest[-2:]) and got < length and not inflater.eof:
            rest.append(more(FIRST_BYTES))
            got += len(rest[-1])
        if self.with_payload:
            while got < length and not inflater.eof:
                rest.append(more(1 << 20))
                got += len(rest[-1])
        block = b"".join(rest)[:length]
        row["payload_length"] = length
        if is_http:
            http, _, block = block.partition(b"\r\n\r\n")
            row["payload_length"] = int(_headers(http).get("content-length", length - len(http) - 4))
        row["payload"] = block if self.with_payload and row["record_type"] != "revisit" else None
        return row

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        system, _ = _open(self.folder)
        rows, held = [], 0
        with system.open_input_file(partition.path) as stream:
            try:
                for at, start in _members(stream, stream.size()):
                    row = self._row(stream, at, start)
                    if row:
                        rows.append(row)
                        held += 200 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                        rows, held = [], 0
            except EOFError as end:
                raise ValueError(f"{partition.path} is cut off in its record at byte {end}") from end
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def measure_payloads(records: DataFrame) -> DataFrame:
    """Records with length and digest of the payloads themselves; those without a payload keep what their headers say."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch.column("payload").to_pylist()
            lengths, digests = batch.column("payload_length").to_pylist(), batch.column("payload_digest").to_pylist()
            for k, payload in enumerate(payloads):
                if payload is not None:
                    lengths[k], digests[k] = len(payload), payload_digest(payload)
            new = {"payload_length": pa.array(lengths, pa.int64()), "payload_digest": pa.array(digests, pa.string())}
            names = [c for c in batch.schema.names if c != "payload"]
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in names], names)

    return records.mapInArrow(run, records.drop("payload").schema)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``"""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of an archive; comparisons of headers reach the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)
