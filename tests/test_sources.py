"""Tests for reading inputs and publishing outputs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from haulometer.sources import sheets
from haulometer.sources.snapshots import read_snapshots
from haulometer.sources.store import (
    PUBLISHED_MARKER,
    ConcurrentReleaseError,
    Release,
    Store,
)
from haulometer.sources.tables import MissingColumnError, Tables
from haulometer.sources.workspace import CHECKPOINT_SETTING, new_work_folder
from tests.rows import account, make_sheet_row
from tests.support import make_arrow_table, rows_of


def test_missing_column_raises_on_read(spark, tmp_path):
    pq.write_table(
        make_arrow_table("accounts", [account()]).drop_columns("is_internal"),
        tmp_path / "accounts.parquet",
    )
    with pytest.raises(MissingColumnError, match="accounts lacks is_internal"):
        Tables(spark, str(tmp_path)).accounts.count()


def test_missing_nested_field_fails_schema_validation(spark):
    accounts_df = spark.sql(
        "SELECT 1L customer_id, 1 frequency, false is_internal, array(named_struct('experiment_key', 'x')) experiments"
    )
    with pytest.raises(MissingColumnError, match=r"experiments\.arm"):
        Tables(spark, "unused", accounts=accounts_df).verify("accounts")


def test_failed_release_is_not_published(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read("numbers") is None
    with store.release() as release:
        release.write("numbers", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.release() as release:
        release.write_all({"numbers": lambda: spark.range(2), "broken": lambda: 1 / 0})
    assert store.read("numbers").count() == 1

    with store.release() as release:
        release.write("numbers", spark.range(3))
    assert store.read("numbers").count() == 3
    assert [release.number for release in store.releases()] == [1, 2]


def test_publishing_checks_only_latest_releases(spark, tmp_path, monkeypatch):
    for number in range(1, 501):
        release_dir = tmp_path / f"release-{number:08d}-attempt"
        release_dir.mkdir()
        (release_dir / PUBLISHED_MARKER).touch()
    (tmp_path / "release-00000501-failed").mkdir()
    store = Store(spark, str(tmp_path))
    checked_releases = set()
    original_has = Release.has
    monkeypatch.setattr(
        Release,
        "has",
        lambda release, name: checked_releases.add(release.number)
        or original_has(release, name),
    )
    with store.release():
        pass
    assert [release.number for release in store.releases(last=3)] == [499, 500, 501]
    assert checked_releases == {499, 500, 501}


@pytest.mark.parametrize("attempt", ["0", "z"])
def test_release_rolls_back_on_concurrent_publish(
    spark, tmp_path, monkeypatch, attempt
):
    store = Store(spark, str(tmp_path))
    concurrent_release_dir = tmp_path / f"release-00000002-{attempt}"
    with store.release() as first_release:
        pass
    with pytest.raises(ConcurrentReleaseError), store.release():
        monkeypatch.setattr(store, "latest", lambda: first_release)
        concurrent_release_dir.mkdir()
        (concurrent_release_dir / PUBLISHED_MARKER).touch()
    assert [release.name for release in store.releases()] == [
        first_release.name,
        concurrent_release_dir.name,
    ]


def test_partition_rerun_preserves_other_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for partition, row_count in [("day=1", 1), ("day=2", 2), ("day=1", 3)]:
        with store.part(partition).release() as release:
            release.write("numbers", spark.range(row_count))
    assert [
        store.part(partition).read("numbers").count()
        for partition in ("day=1", "day=2")
    ] == [3, 2]


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_folder_uses_configured_checkpoint_dir():
    work_dir = new_work_folder(
        make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "step"
    )
    assert work_dir.startswith("hdfs:///shared/step-")


def test_work_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_work_folder(make_fake_cluster_session({}), "step")


def test_escalation_rows_are_normalized_or_rejected(spark, make_tables):
    # Synthetic rows with malformed references and dates.
    sheet_rows = [
        make_sheet_row("social_escalations", " mov-12 3", " Late crew ", "5/1/2026"),
        make_sheet_row("office_escalations", "MV77", None, "5/1/2026"),
        make_sheet_row("office_escalations", "MOV1", "Damage", "25/1/2026"),
        make_sheet_row("social_escalations", "FR9", "Damage", "#N/A"),
        make_sheet_row("social_escalations"),
        make_sheet_row("trip_log", "MOV1"),
    ]
    parsed_df = sheets.parse_escalations(
        Tables(spark, make_tables(sheet_rows=sheet_rows)).sheet_rows
    )
    assert [
        row[1:]
        for row in rows_of(
            parsed_df, "row_id", "escalation_key", "received_on", "status"
        )
    ] == [
        ("MOV123 - Late crew", date(2026, 1, 5), "ok"),
        (None, date(2026, 5, 1), "ok"),
        ("MOV1 - Damage", None, "bad_date"),
        (None, None, "bad_reference"),
        (None, None, "bad_reference"),
    ]


def test_csv_cells_preserve_commas_quotes_and_line_breaks(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'Order,Reason,Date\nMOV1,"Sofa, ""torn""\nand wet",#N/A\nMOV2\n'
    )
    sheet_df = sheets.read_sheet_csv(
        spark, str(tmp_path), "office_escalations"
    ).orderBy("row_id")
    assert [row.cells for row in sheet_df.collect()] == [
        ["MOV1", 'Sofa, "torn"\nand wet', "#N/A"],
        ["MOV2", None, None],
    ]


def test_snapshots_are_parsed_from_plain_and_hive_style_paths(spark, tmp_path):
    files = {
        "2026-05-01/all/a.txt": "0501|2|1.5;; \n;0502||n/a;0503\n",
        "snapshot=2026-06-01/segment=nn/b": "0601|-3",
    }
    for name, text in files.items():
        path = Path(tmp_path, name)
        path.parent.mkdir(parents=True)
        path.write_text(text)
    may, june = date(2026, 5, 1), date(2026, 6, 1)
    assert rows_of(read_snapshots(spark, str(tmp_path), ["a", "b"])) == [
        (may, "all", "0501", "a", 2.0),
        (may, "all", "0501", "b", 1.5),
        (may, "all", "0502", "a", None),
        (may, "all", "0502", "b", None),
        (may, "all", "0503", "a", None),
        (may, "all", "0503", "b", None),
        (june, "nn", "0601", "a", -3.0),
        (june, "nn", "0601", "b", None),
    ]


def test_reads_snapshot_section_with_composite_key(spark, tmp_path):
    weekly_dir = tmp_path / "2026-05-01" / "nano" / "weekly"
    weekly_dir.mkdir(parents=True)
    (weekly_dir / "prices.txt").write_text(
        "AOV=Varnika|0504|900;Mirapol|0504\nSURGE=Varnika|0504|12\n"
    )
    (weekly_dir / "other.txt").write_text("AOV=Oranpet|0504|1")
    result_df = read_snapshots(
        spark, str(tmp_path), ["aov"], "prices.txt", key_parts=2, section="AOV"
    )
    assert rows_of(result_df, "segment", "record_key", "value") == [
        ("nano", "Mirapol|0504", None),
        ("nano", "Varnika|0504", 900.0),
    ]
