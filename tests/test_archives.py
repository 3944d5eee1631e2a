"""Tests for full and incremental ingestion of daily archives."""

from __future__ import annotations

import io
import lzma
import tarfile
from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from headway.plans.subway_ingest import (
    FEED_TABLE,
    pending_archives,
    rejected_archives,
    subway_archive_ingest,
    subway_archives_to_warehouse,
    subway_incremental_ingest,
    subway_rejected_archives,
)
from headway.sources.archives import read_landed_files, sheet, unpack_archives
from headway.sources.schemas import SCHEMAS
from headway.sources.store import TableStore
from headway.sources.tables import table_path
from tests.support import make_archive_bytes, sorted_rows, write_tables

SINGLE_RUN_ARCHIVE = make_archive_bytes(
    {
        "x_trips.csv": "trip_uid\nrun\n",
        "x_stop_times.csv": "trip_uid,stop_id\nrun,1N\nrun,1N\n",
    }
)
# Simulate corruption of the second tar member's header (at byte 1024) inside a valid xz stream.
_TAR = lzma.decompress(SINGLE_RUN_ARCHIVE)
BAD_SECOND_HEADERS = {
    "absent": lzma.compress(_TAR[:1024]),
    "halved": lzma.compress(_TAR[:1200]),
    "corrupt": lzma.compress(_TAR[:1030] + b"?" + _TAR[1031:]),
    "blanked": lzma.compress(_TAR[:1024] + bytes(512) + _TAR[1536:]),
}


@pytest.fixture
def unpack(spark, tmp_path):
    def write_and_unpack(files):
        for name, content in files.items():
            (tmp_path / name).write_bytes(content)
        return unpack_archives(read_landed_files(spark, str(tmp_path)))

    return write_and_unpack


def test_unpack_matches_members_by_name_and_parses_irregular_csv(unpack):
    irregular_csv = '\ufeff"arrival_time",stop_id,trip_uid\r\n17,007N,"a,""b""\nc"\r\n\r\nsoon,,NA\r\n5\r\n'
    members = {
        "notes.txt": "trip_uid\nignored\n",
        "in/folder_stop_times.csv": irregular_csv,
        "first_trips.csv": "trip_uid,route_id\n",
        "second_trips.csv": "trip_uid\nignored\n",
    }
    unpacked_df = unpack({"feed_2024-05-01_csv.tar.xz": make_archive_bytes(members)})
    stop_times_df = sheet(unpacked_df, "stop_times")
    assert set(stop_times_df.columns) == {"file_name", *SCHEMAS["subway_stops"].names}
    rows = sorted_rows(stop_times_df, "trip_uid", "stop_id", "arrival_time", "track")
    assert rows == [
        ("NA", None, None, None),
        ('a,"b"\nc', "007N", 17, None),
        (None, None, 5, None),
    ]
    assert sheet(unpacked_df, "trips").count() == 0


def test_invalid_archives_are_rejected_without_partial_rows(unpack):
    # Simulate a truncated xz stream, a truncated tar inside a valid stream, and non-archive files.
    invalid_files = {
        "cut_2024-05-01_csv.tar.xz": SINGLE_RUN_ARCHIVE[:-4],
        "innercut_2024-05-01_csv.tar.xz": lzma.compress(
            lzma.decompress(SINGLE_RUN_ARCHIVE)[:1540]
        ),
        "html_2024-05-01_csv.tar.xz": b"<html>",
        "nottar_2024-05-01_csv.tar.xz": lzma.compress(b"text" * 500),
        "undated_2024-13-01_csv.tar.xz": SINGLE_RUN_ARCHIVE,
        "undated.tar.xz": SINGLE_RUN_ARCHIVE,
        **{
            f"{corruption}_2024-05-01_csv.tar.xz": content
            for corruption, content in BAD_SECOND_HEADERS.items()
        },
    }
    unpacked_df = unpack(
        {**invalid_files, "sound_2024-05-01_csv.tar.xz": SINGLE_RUN_ARCHIVE}
    )
    assert {
        name
        for name, _, reason in sorted_rows(rejected_archives(unpacked_df))
        if reason
    } == set(invalid_files)
    assert (
        sorted_rows(unpacked_df.where("trip_uid = 'run'"), "file_name")
        == [("sound_2024-05-01_csv.tar.xz",)] * 3
    )


def test_ingest_matches_pandas_reference(spark, small_dir, tmp_path):
    ingested_df = subway_archive_ingest(spark, small_dir, str(tmp_path))
    expected, unreadable = [], []
    for archive in pq.read_table(table_path(small_dir, "subway_archives")).to_pylist():
        name = archive["file_name"]
        try:
            tar = tarfile.open(
                fileobj=io.BytesIO(lzma.decompress(archive["file_bytes"]))
            )
        except lzma.LZMAError:
            unreadable.append((name,))
            continue
        for record_type in ("trips", "stop_times"):
            for member in [
                member for member in tar if f"{record_type}.csv" in member.name
            ][:1]:
                pdf = pd.read_csv(
                    tar.extractfile(member), dtype=str, keep_default_na=False
                )
                pdf = pdf.assign(
                    file_name=name, service_date=name.split("_")[1], sheet=record_type
                )
                expected += pdf.reindex(
                    columns=ingested_df.columns, fill_value=""
                ).values.tolist()

    assert sorted(
        ["" if v is None else str(v) for v in row] for row in sorted_rows(ingested_df)
    ) == sorted(expected)
    assert sorted_rows(
        subway_rejected_archives(spark, small_dir, str(tmp_path)), "file_name"
    ) == sorted(unreadable)


def test_incremental_ingest_skips_loaded_dates_and_retries_empty_dates(spark, tmp_path):
    def make_archive_row(feed, day, content=SINGLE_RUN_ARCHIVE, month=5):
        name = f"{feed}_2024-05-0{day}_csv.tar.xz"
        return {
            "file_name": name,
            "landed_at": datetime(2024, month, 9),
            "file_bytes": content,
        }

    on_time = [
        make_archive_row("a", 1),
        make_archive_row("b", 1),
        make_archive_row("a", 2, b""),
        make_archive_row("a", 3, make_archive_bytes({})),
    ]
    on_time += [
        make_archive_row(corruption, 4, content)
        for corruption, content in BAD_SECOND_HEADERS.items()
    ]
    late = [make_archive_row("late", day, month=8) for day in (1, 2, 3, 4)]
    input_dir = write_tables(tmp_path / "in", subway_archives=on_time + late)

    report = sorted_rows(subway_incremental_ingest(spark, input_dir, f"{tmp_path}/out"))
    assert [(day.day, *counts) for day, *counts in report] == [
        (1, 1, 2, 2, 4),
        *((n, 2, 1, 1, 2) for n in (2, 3, 4)),
    ]
    processed_files = sorted_rows(
        sheet(TableStore(spark, f"{tmp_path}/out").read(FEED_TABLE), "archives"),
        "file_name",
    )
    assert processed_files == sorted(
        (archive["file_name"],) for archive in on_time + late[1:]
    )


def test_large_csv_is_not_split_inside_quoted_field(unpack):
    field = "a\n" * 100
    members = {
        "stop_times.csv": "track,stop_id\n" + f'"{field}",7\n' * 12_000 + "x,7,extra",
        "trips.csv": "trip_uid\n\n",
    }
    stop_times_df = sheet(
        unpack({"feed_2024-05-01_csv.tar.xz": make_archive_bytes(members)}),
        "stop_times",
    )
    assert sorted_rows(stop_times_df.groupBy("track", "stop_id").count()) == [
        (field, "7", 12_000),
        ("x", "7", 1),
    ]


def test_later_archives_update_published_rows_and_rerun_is_idempotent(spark, tmp_path):
    def make_archive_row(month, trips_csv, stops_csv):
        header = "trip_uid,stop_id,track,arrival_time,departure_time\n"
        content = make_archive_bytes(
            {
                "trips.csv": f"trip_uid,route_id\n{trips_csv}",
                "stop_times.csv": header + stops_csv,
            }
        )
        return {
            "file_name": f"a_2024-0{month}-01_csv",
            "landed_at": datetime(2024, month, 2),
            "file_bytes": content,
        }

    archives = [
        make_archive_row(5, "r,A\nr,A\n,B\n", "r,1N,,0,0\n,2N,x,0,10\n"),
        make_archive_row(8, "", "r,1N,y,1770,1800\n"),
    ]
    stations = [{"stop_id": "1N", "borough": "North"}]
    input_dir = write_tables(
        tmp_path / "in", subway_archives=archives, subway_stations=stations
    )
    published_df = subway_archives_to_warehouse(
        spark, input_dir, f"{tmp_path}/out", fare=3.0
    )
    trips = sorted_rows(
        published_df.where("table_name = 'trips'"),
        "trip_uid",
        "fare_per_trip",
        "trip_duration_hours",
    )
    assert trips == [("r", 3.0, 0.5), ("r", 3.0, 0.5), (None, 3.0, None)]
    stops = sorted_rows(
        published_df.where("table_name = 'stops'"),
        "track",
        "borough",
        "stop_duration_seconds",
    )
    assert stops == [("x", None, 10), ("y", "North", 20), ("y", "North", 30)]
    rerun_df = subway_archives_to_warehouse(
        spark, input_dir, f"{tmp_path}/out", fare=3.0, landed_before=[None]
    )
    assert sorted(rerun_df.inputFiles()) == sorted(published_df.inputFiles())


def test_pending_archives_prunes_files_for_loaded_dates(spark, table, tmp_path):
    names = [
        "a_2024-05-01_csv.tar.xz",
        "b_2024-05-01_csv.tar.xz",
        "a+b 5%_2024-05-02_csv.tar.xz",
    ]
    for name in names:
        (tmp_path / name).write_bytes(SINGLE_RUN_ARCHIVE)
    loaded_dates_df = table([(date(2024, 5, 1),)], "service_date date")
    pending_df = pending_archives(
        read_landed_files(spark, str(tmp_path)), loaded_dates_df
    ).select("file_name", "file_bytes")
    assert pending_df.collect() == [(names[2], SINGLE_RUN_ARCHIVE)]
    scan = pending_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


@pytest.mark.parametrize(
    "new", [[None], [f"{feed}_2024-05-02_csv" for feed in range(1001)]]
)
def test_pending_archives_includes_null_file_names_and_large_backfills(table, new):
    archives_df = table(zip(["a_2024-05-01_csv", *new]), "file_name string")
    assert sorted_rows(
        pending_archives(archives_df, table([(date(2024, 5, 1),)], "service_date date"))
    ) == sorted(zip(new))
