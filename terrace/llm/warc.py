"""Web archives whose records are compressed one by one with a shared dictionary.

Each file starts with a skippable Zstandard frame that holds a dictionary, built
from the file's first records. Every record follows in a frame of its own, so a
reader can start at any record. Of pages with equal payloads one is archived
in full, the others are revisits that refer to it.

Tasks write files under names of their own, and the list of files is a table
that Spark commits. Files of failed or repeated tasks are never in that list.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.common import written
from terrace.session import run_folder
from terrace.sources.tables import read_table

#: Magic number of the skippable frame for dictionaries in WARC files.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Payload bytes at the start of a file from which its dictionary is built.
SAMPLE_BYTES = 2 << 20
FILE_BYTES = 256 << 20
LEVEL = 3
_READ = 1 << 20
RECORD = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary"


def _header(fields: dict[str, object]) -> bytes:
    """Header lines; fields without a value are left out and line breaks are percent-encoded."""
    lines = (f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n" for k, v in fields.items() if v is not None)
    return "".join(lines).encode()


def record_bytes(row: dict[str, object], date: str) -> bytes:
    """One response or revisit record.

    ``Page-Id`` and ``Refers-To-Page-Id`` are extension fields; a revisit keeps
    only the HTTP header of its page.
    """
    payload = row["payload"]
    block = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    revisit = row["target"] is not None
    if not revisit:
        block += payload
    head = _header(
        {
            "WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(row['row']))}>",
            "WARC-Date": date,
            "WARC-Target-URI": row["url"],
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(row["digest"]).decode(),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(row['target']))}>" if revisit else None,
            "Page-Id": row["page_id"],
            "Refers-To-Page-Id": row["refers_to"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the end of the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _write_archives(folder: str, date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    rows = (record_bytes(row, date) for batch in batches for part in range(0, len(batch), 64) for row in batch.slice(part, 64).to_pylist())
    first = next(rows, None)
    while first is not None:
        samples, size = [first], len(first)
        while size < SAMPLE_BYTES and (record := next(rows, None)) is not None:
            samples.append(record)
            size += len(record)
        dictionary = build_dictionary(samples)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        name, n = f"{uuid.uuid4().hex}.warc.zst", 0
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for record in samples:
                out.write(packer.compress(record))
            n, samples, first = len(samples), [], None
            for record in rows:
                if out.tell() >= FILE_BYTES:
                    first = record
                    break
                out.write(packer.compress(record))
                n += 1
            size = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n]), pa.array([size])], ["file", "n_records", "bytes"])


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_payload: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the files (``file``, ``n_records``, ``bytes``).

    A NULL page is an empty payload. Of payloads with ``min_payload`` bytes or
    more that are equal, the one with the largest ``page_id`` is the response;
    NULL ids come last, and of equal ids the row that was read last wins.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    # Written, so that row numbers stay the same in all that follows.
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "archive-pages")
    large = F.octet_length("payload") >= min_payload
    latest = (
        rows.where(large).groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    revisit = large & (F.col("latest.row") != F.col("row"))
    records = rows.join(latest, "digest", "left").select(
        *rows.columns, F.when(revisit, F.col("latest.row")).alias("target"), F.when(revisit, F.col("latest.page_id")).alias("refers_to")
    )
    return written(records.mapInArrow(partial(_write_archives, folder, date), "file string, n_records bigint, bytes bigint"), "archive-files")


def read_records(source) -> Iterator[bytes]:
    """The records of one archive, read piece by piece from a binary stream."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    data = b""
    while data or (data := source.read(_READ)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(_READ)):
                raise EOFError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict[str, object]:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-Id", "Refers-To-Page-Id")}
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number["Page-Id"],
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "refers_to": number["Refers-To-Page-Id"],
        "payload": None if revisit else payload,
    }


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    schema = pa.schema(list(zip((f.split()[0] for f in RECORD.split(", ")), kinds)))
    for file in (x for batch in batches for x in batch.column("file").to_pylist()):
        store, path = fs.FileSystem.from_uri(file)
        held, size = [], 0
        with store.open_input_stream(path) as source:
            for record in read_records(source):
                held.append(parse_record(record))
                size += len(record)
                if size >= 4 * _READ:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the listed archives; a revisit has no ``payload`` of its own."""
    names = files.select("file")
    return names.repartition(max(1, names.count())).mapInArrow(_read_archives, RECORD)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    files = write_archives(read_table(spark, data_dir, "pages"), run_folder(spark, "archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
