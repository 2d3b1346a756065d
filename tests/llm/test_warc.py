"""Tests for WARC archives: round trips, revisit records and the on-disk file format."""

import hashlib
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from martsync.llm.queries import archived_pages
from martsync.llm.warc import read_warc, restore_pages, write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_text,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values

URL = "https://example.invalid/é"


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    html = {
        1: large_html,
        7: large_html,
        4: large_html,
        2: small_html,
        3: small_html,
        5: None,
        6: "",
        8: large_html + "!",
    }
    result_df = archived_pages(
        spark,
        write_corpus(tmp_path, pages=[(n, URL, text) for n, text in html.items()]),
    )
    payloads = {n: (text or "").encode() for n, text in sorted(html.items())}
    assert values(result_df, *result_df.columns) == [
        (
            n,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 7) if n in (1, 4) else ("response", None)),
        )
        for n, payload in payloads.items()
    ]


def test_round_trip_with_edge_case_pages_and_payload_skew(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicate = generate_text(1, 300)
    large_html = random.Random(1).randbytes(6_000_000).hex()
    rows = [
        (n, URL, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", large_html]
        )
    ]
    rows += [
        (None, None, duplicate),
        (9_999, "", duplicate),
        (9_999, "", duplicate),
        *((n, URL, duplicate) for n in range(100, 8_000)),
    ]
    archive_dir = str(tmp_path / "an archive")
    write_warc(
        add_conflicting_columns(
            table(spark, rows, SCHEMAS["pages"]), "payload content original"
        ),
        archive_dir,
    )

    records_df = read_warc(spark, archive_dir)
    assert records_df.filter("refers_to = 9999").count() == 7_900
    assert Counter(map(tuple, restore_pages(records_df).collect())) == Counter(
        (n, url, html or "") for n, url, html in rows
    )


def test_writes_skippable_dictionary_frame_then_one_frame_per_record(spark, tmp_path):
    rows = [
        (n, f"{URL}/a b\r\n{n}", f"<html><body><p>{generate_text(n)}</p></body></html>")
        for n in range(300)
    ]
    write_warc(table(spark, rows, SCHEMAS["pages"]).coalesce(1), str(tmp_path))
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))

    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    remaining, records = content[8 + size :], []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    for (n, _, html), record in zip(rows, records, strict=True):
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"\r\n\r\n{html}\r\n\r\n".encode()
        )
        assert f"WARC-Target-URI: {URL}/a%20b%0D%0A{n}\r\n".encode() in record
    assert len(content) < 0.7 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_large_partition_rolls_over_to_multiple_files(spark, tmp_path):
    rows = [(n, URL, random.Random(n).randbytes(50_000).hex()) for n in range(100)]
    manifest_df = write_warc(
        table(spark, rows, SCHEMAS["pages"]).coalesce(1), str(tmp_path), file_bytes=1
    )
    assert manifest_df.count() == 3
    assert values(read_warc(spark, str(tmp_path)), "page_id") == list(range(100))


def test_reads_only_committed_and_complete_files(spark, tmp_path):
    pages_df = table(spark, [(1, None, None)], SCHEMAS["pages"])
    write_warc(pages_df, str(tmp_path))
    (path,) = tmp_path.glob("*.warc.zst")
    (tmp_path / "part-of-a-lost-executor.warc.zst").write_bytes(path.read_bytes())
    assert read_warc(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))

    # Deliberately truncate the file.
    path.write_bytes(path.read_bytes()[:-10])
    with pytest.raises(PythonException, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()
