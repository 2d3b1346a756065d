"""Read and write WARC files with one Zstandard frame per record and an embedded compression dictionary.

The files follow WARC 1.1 and the IIPC's "Zstandard Compression for WARC Files". The writer trains the
dictionary on the first records of a file and stores it in a leading skippable frame, so common
headers and markup compress well while each record can still be decompressed independently.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martsync.llm.expressions import sanitize_text
from martsync.llm.file_sets import FileSet, generate_file_name, read_files
from martsync.llm.workers import BLOCK_BYTES, Batches
from martsync.operators.skew import lookup_join
from martsync.workspace import WorkFolder, materialize

# Constants defined by the two specifications.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")
PLACEHOLDER_URL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

NO_URL = "about:invalid"
DICTIONARY_BYTES = 110 * 2**10
TRAINING_BYTES = 4 * 2**20
MIN_TRAINING_RECORDS = 16
MANIFEST_SCHEMA = "file string, records long, bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    archived_at: datetime | None = None,
    file_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes the response record and the others become revisits of it. Rows tied for the
    largest id, and rows with a null id, are responses. Null html becomes an empty payload, and other
    columns are ignored. Spaces and control characters in URLs are percent-encoded. Empty input writes
    no files; a directory that already contains some is an error. Returns the manifest.
    """
    spark = pages.sparkSession
    files = FileSet.at(spark, output_dir, MANIFEST_SCHEMA)
    files.require_empty(spark)
    date = f"{(archived_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_files(batches: Batches) -> Iterator[dict]:
        records = (
            _serialize_record(date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        while training_records := list(_take_until_size(records, TRAINING_BYTES)):
            yield _write_file(files, training_records, records, file_bytes, level)

    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        payloads.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .where("first < original")
    )
    with WorkFolder(spark, "warc") as work_dir:
        joined = lookup_join(
            payloads,
            work_dir.save(duplicates.drop("first"), "repeated"),
            ["content"],
            "left",
        )
        refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original"))
        return files.write(
            joined.select("page_id", "url", "payload", refers_to.alias("refers_to")),
            write_files,
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records written by ``write_warc`` into a DataFrame with ``RECORD_SCHEMA``.

    The size and SHA-1 digest describe the full payload, even for revisits, whose payload is null.
    A digest mismatch in a response record fails the job.
    """
    files = FileSet.at(spark, input_dir, MANIFEST_SCHEMA)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(entry: dict) -> Batches:
        records = _read_file(files, entry)
        while batch := list(_take_until_size(records, BLOCK_BYTES)):
            yield pa.RecordBatch.from_pylist(
                [_parse_record(record) for record in batch], schema
            )

    return read_files(files.manifest(spark), read_file, RECORD_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and ``html``, resolving revisits to their original payloads."""
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'")
    join_keys = ["refers_to", "payload_digest"]
    originals = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    ).dropDuplicates(join_keys)
    revisits = lookup_join(
        records.where("record_type = 'revisit'").drop("payload"), originals, join_keys
    )
    return responses.unionByName(revisits).selectExpr(
        "page_id", "url", "CAST(payload AS string) AS html"
    )


def _take_until_size(records: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Yield records until their combined length reaches ``size`` bytes."""
    while size > 0 and (record := next(records, None)) is not None:
        size -= len(record)
        yield record


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{digest}').urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            NO_URL
            if url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        ),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": PLACEHOLDER_URL,
            "WARC-Refers-To": make_record_id(refers_to),
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    # Dictionary training fails with too few samples, so repeat the records of small inputs.
    samples = [record[:DICTIONARY_BYTES] for record in records] * (
        1 + MIN_TRAINING_RECORDS // len(records)
    )
    dict_size = min(DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 32))
    return zstandard.train_dictionary(dict_size, samples, k=200, d=8, level=level)


def _write_file(
    files: FileSet,
    training_records: list[bytes],
    remaining_records: Iterator[bytes],
    target_bytes: int,
    level: int,
) -> dict:
    dictionary = _train_dictionary(training_records, level)
    compress = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    ).compress
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    file_name = generate_file_name(".warc.zst")
    record_count = 0
    with files.create(file_name) as stream:
        bytes_written = stream.write(
            FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
        for record_count, record in enumerate(
            chain(training_records, remaining_records), 1
        ):
            bytes_written += stream.write(compress(record))
            if bytes_written >= target_bytes and record_count >= len(training_records):
                break
    return {"file": file_name, "records": record_count, "bytes": bytes_written}


def _read_file(files: FileSet, entry: dict) -> Iterator[bytes]:
    """Yield each record in a file, without its trailing blank lines."""
    with files.open(entry["file"]) as stream:
        magic, frame_size = FRAME_HEADER.unpack(stream.read(FRAME_HEADER.size))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{entry['file']} does not begin with a dictionary")
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(stream.read(frame_size))
        )
        reader = io.BufferedReader(
            zstandard.ZstdDecompressor(dictionary).stream_reader(
                stream, read_across_frames=True
            )
        )
        for _ in range(entry["records"]):
            lines = []
            while (line := reader.readline()) != b"\r\n":
                if not line:
                    raise ValueError(f"{entry['file']} is cut short")
                lines.append(line)
            header = b"".join(lines)
            yield header + b"\r\n" + reader.read(
                int(_parse_header_fields(header)["Content-Length"])
            )
            reader.read(4)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(
        line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if line
    )


def _parse_record(record: bytes) -> dict:
    header, http_header, payload = record.split(b"\r\n\r\n", 2)
    fields = _parse_header_fields(header)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_header_fields(http_header)["Content-Length"])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }
