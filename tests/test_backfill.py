"""Tests for reloading and reading individual date partitions of the combined subway tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import broadcast, expr

from headway import cli, fs
from headway.plans.subway_ingest import (
    FEED_TABLE,
    get_current_archives,
    get_current_rows,
    ingest_new_dates,
    select_main_fields,
    rejected_archives,
    reload_dates,
    subway_archive_ingest,
    subway_date_backfill,
)
from headway.sources.store import TableStore
from headway.sources.tables import read_table
from tests.support import make_archive_bytes, assert_same_rows, sorted_rows


def make_archive(
    feed: str, day: int, record_types=("trips", "stop_times")
) -> tuple[str, bytes]:
    members = {f"{name}.csv": f"trip_uid\n{feed}{day}\n" for name in record_types}
    return f"{feed}_2024-05-0{day}_csv.tar.xz", (
        make_archive_bytes(members) if record_types else b""
    )


def collect_line_labels(df) -> list[str]:
    return [
        f"{trip_uid} {record_type}"
        for trip_uid, record_type in sorted_rows(df, "trip_uid", "sheet")
    ]


def expected_line_labels(*trip_uids: str) -> list[str]:
    return [
        f"{trip_uid} {record_type}"
        for trip_uid in trip_uids
        for record_type in ("stop_times", "trips")
    ]


@pytest.fixture
def archives(table):
    return lambda *rows: table(rows, "file_name string, file_bytes binary")


@pytest.fixture
def dates(table):
    return lambda *days: table(
        [(date(2024, 5, day),) for day in days], "service_date date"
    )


@pytest.fixture
def store(spark, tmp_path, archives) -> TableStore:
    table_store = TableStore(spark, str(tmp_path))
    ingest_new_dates(
        archives(
            make_archive("a", 1),
            make_archive("a", 2),
            make_archive("a", 3),
            make_archive("bad", 2, ()),
        ),
        table_store,
    )
    return table_store


def test_reload_replaces_only_requested_dates_in_both_tables(
    store, archives, dates, tmp_path
):
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}
    archives_df = archives(
        make_archive("late", 1),
        make_archive("bad", 2, ["trips"]),
        make_archive("a", 4),
        make_archive("worse", 4, ()),
    )
    for _ in range(2):
        reload_dates(archives_df, dates(2, 2, 3, 4), store)
        feed_df = store.read(FEED_TABLE)
        assert collect_line_labels(get_current_rows(feed_df)) == [
            *expected_line_labels("a1", "a4"),
            "bad2 trips",
        ]
    assert sorted_rows(
        rejected_archives(get_current_archives(feed_df)), "file_name"
    ) == [make_archive("worse", 4)[:1]]
    assert feed_df.where("file_name LIKE 'late%'").count() == 0
    assert {file: file.stat().st_mtime_ns for file in mtimes} == mtimes

    ingest_new_dates(archives(make_archive("b", 2), make_archive("b", 3)), store)
    assert collect_line_labels(
        get_current_rows(store.read(FEED_TABLE), dates(2, 3))
    ) == [*expected_line_labels("b3"), "bad2 trips"]


def test_reload_is_atomic_when_interrupted(store, archives, dates, monkeypatch):
    write_text = fs.write_text
    archives_df = archives(make_archive("a", 2), make_archive("b", 2))

    def fail_on_commit_marker(spark, file, text):
        if file.endswith(".done"):
            raise OSError("stopped")
        write_text(spark, file, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(fs, "write_text", fail_on_commit_marker)
        reload_dates(archives_df, dates(2), store)
    assert collect_line_labels(
        get_current_rows(store.read(FEED_TABLE))
    ) == expected_line_labels("a1", "a2", "a3")
    reload_dates(archives_df, dates(2), store)
    assert collect_line_labels(
        get_current_rows(store.read(FEED_TABLE))
    ) == expected_line_labels("a1", "a2", "a3", "b2")


def test_reading_selected_dates_prunes_other_partitions(
    spark, store, archives, dates, tmp_path
):
    reload_dates(
        archives(make_archive("b", 2), make_archive("b", 3)), dates(2, 3), store
    )
    # Corrupt the files for the unselected date and the superseded load so that reading any of them fails.
    excluded_files = [
        *tmp_path.rglob("day=2024-05-03/*.parquet"),
        *tmp_path.rglob("load_run=1/*/day=2024-05-02/*.parquet"),
    ]
    for file in excluded_files:
        file.write_bytes(b"x" * 100)
    feed_df = store.read(FEED_TABLE)
    expected = expected_line_labels("a1", "b2")
    calendar_df = spark.range(1, 9).select(
        expr("make_date(2024, 5, id) AS service_date"), "id"
    )
    assert (
        len(excluded_files) == 6
        and collect_line_labels(get_current_rows(feed_df, dates(1, 2))) == expected
    )
    assert (
        collect_line_labels(
            get_current_rows(feed_df).join(
                broadcast(calendar_df.where("id < 3")), "service_date"
            )
        )
        == expected
    )
    assert (
        collect_line_labels(
            get_current_rows(feed_df).where("service_date = DATE '2024-05-02'")
        )
        == expected[2:]
    )


def test_backfill_matches_full_ingest(spark, small_dir, tmp_path):
    report_df = subway_date_backfill(spark, small_dir, str(tmp_path))
    full_ingest = subway_archive_ingest(spark, small_dir).toArrow()
    assert_same_rows(
        select_main_fields(
            get_current_rows(TableStore(spark, str(tmp_path)).read(FEED_TABLE))
        ),
        full_ingest,
    )

    landed_files = sorted_rows(
        read_table(spark, small_dir, "subway_archives"), "file_name", "landed_at"
    )
    late_files = {
        name for name, landed_at in landed_files if str(landed_at) >= "2024-07-01"
    }
    expected = []
    for day, day_pdf in full_ingest.to_pandas().groupby("service_date"):
        initial_count = (~day_pdf.file_name.isin(late_files)).sum()
        action = (
            "kept"
            if not any(str(day) in name for name in late_files)
            else "replaced" if initial_count else "added"
        )
        counts = (
            (day_pdf.sheet == record_type).sum()
            for record_type in ("trips", "stop_times")
        )
        expected.append(
            (day, action, initial_count, day_pdf.file_name.nunique(), *counts)
        )
    assert sorted_rows(report_df) == expected


def test_cli_loads_and_reloads_dates(spark, tmp_path):
    command = [
        "ingest",
        "--landing",
        f"{tmp_path}/landing",
        "--output",
        f"{tmp_path}/out",
    ]
    (tmp_path / "landing").mkdir()
    for (name, content), options in (
        (make_archive("a", 1), []),
        (make_archive("b", 1), ["--reload", "2024-05-01"]),
    ):
        (tmp_path / "landing" / name).write_bytes(content)
        cli.main(command + options)
    assert collect_line_labels(
        get_current_rows(TableStore(spark, f"{tmp_path}/out").read(FEED_TABLE))
    ) == expected_line_labels("a1", "b1")
