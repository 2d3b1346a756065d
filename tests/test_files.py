"""Tests for staged files and work folders. The edge-case strings are synthetic."""

from __future__ import annotations

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from martsync.schema import KEY_FILE, SOURCE_LINES, TEXT, struct
from martsync.sources.files import (
    read_dataset,
    read_datasets,
    stage_dataset,
    write_dataset,
)
from martsync.sources.snapshot import take_snapshot
from martsync.workspace import (
    SHARED_FOLDER_SETTING,
    WorkFolder,
    materialize,
    get_shared_folder,
)
from tests.support import to_multiset, create_df, line, create_source, values

PAIR_SCHEMA = struct(first=TEXT, last=TEXT)
SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "N", "\0", "\ufeff", "🙂"]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    texts += [None, "NULL", "007", "я" * 100_000]
    df = create_df(
        spark, [{"first": text, "last": text} for text in texts], PAIR_SCHEMA
    )
    assert to_multiset(
        write_dataset(df, str(tmp_path / "texts.csv")).toArrow()
    ) == to_multiset(df.toArrow())


def test_csv_round_trip_preserves_precision(spark, tmp_path):
    boundary_row = line(
        2**63 - 1,
        unit_cost="99999999999999.9999",
        quantity="0.0001",
        sold_at=datetime(1, 1, 1, 0, 0, 0, 1),
    )
    df = create_df(
        spark, [boundary_row, dict.fromkeys(SOURCE_LINES.names)], SOURCE_LINES
    )
    assert to_multiset(
        write_dataset(df, str(tmp_path / "lines.csv")).toArrow()
    ) == to_multiset(df.toArrow())


@pytest.mark.parametrize("content", ["last,first\na,b\n", "first,last\na,b,c\n"])
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, content):
    path = tmp_path / "odd.csv"
    path.write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_dataset(spark, str(path), PAIR_SCHEMA).collect()


def test_format_is_inferred_from_file_extension(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("a.parquet", "b.csv", "c.parquet")]
    for path in paths:
        write_dataset(create_df(spark, [{"first": Path(path).stem}], PAIR_SCHEMA), path)
    expected = [("a", "parquet"), ("b", "csv"), ("c", "parquet")]
    assert (
        values(read_datasets(spark, paths, PAIR_SCHEMA), "first", "staged_as")
        == expected
    )
    with pytest.raises(ValueError, match="ends in"):
        read_dataset(spark, "lines.json", PAIR_SCHEMA)


@pytest.mark.parametrize("parquet_fails", [False, True])
def test_snapshot_and_keys_fall_back_to_csv(spark, tmp_path, parquet_fails):
    folder = WorkFolder(spark, "run", str(tmp_path))
    if parquet_fails:
        Path(folder / "snapshot.parquet").mkdir(parents=True)
    source = create_source(spark, line(1), line(1), line(None, account_id=None))

    snapshot = take_snapshot(source, "left", folder)
    keys = snapshot.save_keys()

    suffix = "csv" if parquet_fails else "parquet"
    assert (snapshot.path, keys.path) == (
        folder / f"snapshot.{suffix}",
        folder / f"snapshot_keys.{suffix}",
    )
    assert to_multiset(snapshot.rows.toArrow()) == to_multiset(
        source.joined("left").toArrow()
    )
    assert values(read_dataset(spark, keys.path, KEY_FILE), "line_key") == [
        "_7_0",
        "a_7_1",
        "a_7_1",
    ]


def test_work_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").write_text("keep")
    with WorkFolder(spark, "run", str(tmp_path)) as folder:
        assert folder.save(spark.range(3), "numbers").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_materialize_writes_to_shared_folder(spark):
    (folder,) = {
        path.rpartition("/")[0]
        for path in materialize(spark.range(3), "numbers").inputFiles()
    }
    assert urlparse(folder).path.startswith(urlparse(get_shared_folder(spark)).path)


def test_cluster_requires_configured_shared_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    settings = {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    assert (
        get_shared_folder(SimpleNamespace(conf=settings, sparkContext=cluster_context))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_source_read_failure_does_not_trigger_csv_fallback(spark, tmp_path, caplog):
    with pytest.raises(Exception, match="source is down"):
        stage_dataset(
            spark.range(3).selectExpr(
                "if(id = 2, raise_error('source is down'), id) AS id"
            ),
            str(tmp_path / "rows"),
        )
    assert "CSV" not in caplog.text and not (tmp_path / "rows.csv").exists()
