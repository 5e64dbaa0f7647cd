"""WARC archives of web pages, and a normaliser for archives that are one gzip stream.

Readers reach a single record only if every record is a gzip member of its own. The normaliser inflates a whole-file
stream once, from start to end, writes each record as its own member, and puts an index of offsets beside the file.
Archives are plain files in a folder that all executors share. A task names its files anew on each attempt and reports
them when done, so a lost executor leaves files that nobody lists, never half an archive.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.scratch import written
from grist.session import scratch_path
from grist.sources.tables import table_path

#: shorter payloads are always stored, as a reference would save nothing
MIN_SHARED_BYTES = 100
FILE_BYTES = 256 << 20
CHUNK = 1 << 20
PAGE_ID = "urn:x-page:"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit one, which holds the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE_ID}{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _write_streams(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        name, out, size, gz = None, None, 0, None

        def close() -> pa.RecordBatch:
            out.write(gz.flush())
            out.close()
            return pa.record_batch({"file": [name]})

        for batch in batches:
            for page, url, payload, digest, refers in zip(*(batch.column(i) for i in range(5))):
                if out is None:
                    name, gz, size = f"{uuid.uuid4().hex}.warc.gz", zlib.compressobj(1, wbits=31), 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                raw = record(page.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers.as_py(), date)
                out.write(gz.compress(raw))
                size += len(raw)
                if size >= FILE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return run


class Inflated:
    """The inflated bytes of a gzip file, of one member or several, read forwards a chunk at a time."""

    def __init__(self, stream):
        self.stream, self.gz, self.held = stream, zlib.decompressobj(31), b""

    def _more(self) -> bool:
        raw = self.gz.unconsumed_tail or self.gz.unused_data or self.stream.read(CHUNK)
        if self.gz.eof:
            self.gz = zlib.decompressobj(31)
        if not raw:
            return False
        self.held += self.gz.decompress(raw, CHUNK)
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; nothing at the end of the file."""
        while (at := self.held.find(mark)) < 0:
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record's header")
                return b""
        out, self.held = self.held[:at + len(mark)], self.held[at + len(mark):]
        return out

    def copy(self, size: int, to: Callable[[bytes], object]) -> None:
        """Hands on the next ``size`` bytes."""
        while size:
            if not self.held and not self._more():
                raise ValueError("the archive ends within a record")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            to(part)


def headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:]) if v}


def normalise(stream, out) -> list[dict]:
    """Rewrites an archive with one gzip member per record; returns the offset and length of each, with its id."""
    source, index, offset = Inflated(stream), [], 0
    while head := source.until(b"\r\n\r\n"):
        head = head.lstrip(b"\r\n")
        fields, gz, size = headers(head), zlib.compressobj(6, wbits=31), 0

        def put(raw: bytes) -> None:
            nonlocal size
            out.write(raw)
            size += len(raw)

        put(gz.compress(head))
        source.copy(int(fields["content-length"]) + 4, lambda part: put(gz.compress(part)))
        put(gz.flush())
        index.append({"id": fields["warc-record-id"], "type": fields["warc-type"], "offset": offset, "length": size})
        offset += size
    return index


def _normalise_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                new = f"{uuid.uuid4().hex}.records.warc.gz"
                with store.open_input_stream(f"{path}/{file}", compression=None) as source, store.open_output_stream(f"{path}/{new}", compression=None) as out:
                    index = normalise(source, out)
                with store.open_output_stream(f"{path}/{new}.index.jsonl", compression=None) as out:
                    out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
                yield pa.record_batch({"file": [new]})

    return run


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        number = lambda urn: int(urn.strip("<>").removeprefix(PAGE_ID))
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{file}.index.jsonl", compression=None) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                rows = []
                with store.open_input_file(f"{path}/{file}") as archive:
                    for entry in entries:
                        archive.seek(entry["offset"])
                        head, _, block = zlib.decompress(archive.read(entry["length"]), 31).partition(b"\r\n\r\n")
                        fields = headers(head)
                        http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
                        digest, size = fields["warc-payload-digest"].removeprefix("sha256:"), int(headers(http)["content-length"])
                        if fields["warc-type"] == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                            raise ValueError(f"record {entry['id']} of {file} is damaged")
                        refers = fields.get("warc-refers-to")
                        rows.append((number(fields["warc-record-id"]), size, digest, fields["warc-type"], number(refers) if refers else None))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html) into ``folder``, each file one gzip stream.

    The payload is ``html`` in UTF-8; NULL counts as empty. Of the rows with one payload of at least
    MIN_SHARED_BYTES, that with the smallest page_id is stored and the others refer to it; rows without a page_id are
    left out. Returns the files' names.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    # written first, so that Spark knows how small it is and need not shuffle the payloads
    rows = rows.join(written(first, "warc-shared"), "digest", "left")
    refers = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    return written(rows.select("page_id", "url", "payload", "digest", refers.alias("refers")).mapInArrow(_write_streams(folder, date), "file string"), "warc-files")


def _one_a_task(files: DataFrame) -> DataFrame:
    return files.repartition(max(1, files.count()), "file")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrites each file record by record, with its index beside it; returns the new names."""
    return written(_one_a_task(files).mapInArrow(_normalise_files(folder), "file string"), "warc-normalised")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record, reached through the index.

    Size and digest are those of the full payload; for stored payloads they are checked.
    """
    return _one_a_task(files).mapInArrow(_read_files(folder), RECORD)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` as archives, normalises these and reads all records back; an empty table gives no record."""
    return read_archives(normalise_archives(write_archives(pages, folder), folder), folder)


def archive_round_trip_from(spark: SparkSession, tables: str) -> DataFrame:
    """The records of all pages, written to the shared scratch folder and read back."""
    return archive_round_trip(spark.read.parquet(table_path(tables, "pages")), scratch_path(spark, "warc"))
