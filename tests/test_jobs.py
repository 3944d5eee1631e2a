"""Test job restarts, retries and pipeline branches."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from headway.operators.reshape import MissingColumnError
from headway.plans.job import Job
from headway.plans.subway import subway_trips_etl
from headway.plans.taxi_branches import run_taxi
from headway.sources.store import MissingTableError
from headway.sources.tables import table_path
from tests.support import sorted_rows, write_rows, write_tables


def test_stage_output_is_reused_until_input_or_settings_change(spark, tmp_path):
    def run(**settings):
        published = subway_trips_etl(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", **settings
        )
        return published.inputFiles(), sorted_rows(
            published, "trip_uid", "fare_per_trip"
        )

    write_tables(tmp_path / "in", subway_trips=[{"trip_uid": "a"}], subway_stops=[])
    files, rows = run()
    assert rows == [("a", 2.9)]
    assert run() == (files, rows)
    assert run(fare=3.0)[1] == [("a", 3.0)]
    write_tables(tmp_path / "in", subway_trips=[{"trip_uid": "b"}])
    assert run(fare=3.0)[1] == [("b", 3.0)]


def test_stage_retries_transient_errors_up_to_three_attempts(spark, tmp_path):
    job = Job(spark, str(tmp_path))
    assert (
        job.stage("flaky", Mock(side_effect=[OSError, OSError, spark.range(4)])).count()
        == 4
    )

    failing_stage = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        job.stage("broken", failing_stage)
    assert failing_stage.call_count == 3

    misconfigured_stage = Mock(side_effect=ValueError)
    with pytest.raises(ValueError):
        job.stage("refused", misconfigured_stage)
    assert misconfigured_stage.call_count == 1


def test_overwritten_part_file_triggers_stage_rebuild(spark, tmp_path):
    part_file = tmp_path / "subway_trips.parquet" / "part-0.parquet"
    part_file.parent.mkdir()
    file_sizes = set()
    for trip_uid in ("a", "b"):
        write_rows(part_file, "subway_trips", [{"trip_uid": trip_uid}])
        file_sizes.add(part_file.stat().st_size)
        job = Job(spark, f"{tmp_path}/out")
        assert sorted_rows(
            job.stage("copy", job.read(str(tmp_path), "subway_trips").distinct),
            "trip_uid",
        ) == [(trip_uid,)]
    assert len(file_sizes) == 1


def test_interrupted_write_is_not_treated_as_complete(spark, tmp_path):
    def write_and_interrupt(path):
        spark.range(1).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        Job(spark, str(tmp_path)).save("t", write_and_interrupt)
    assert Job(spark, str(tmp_path)).stage("t", lambda: spark.range(5)).count() == 5


def test_missing_column_fails_job_before_writing(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", subway_trips=[], subway_stops=[])
    stops_path = table_path(input_dir, "subway_stops")
    pq.write_table(pq.read_table(stops_path).drop_columns("track"), stops_path)
    with pytest.raises(MissingColumnError, match="lacks track"):
        subway_trips_etl(spark, input_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_branch_resumes_without_running_other_branches(spark, tiny_dir, tmp_path):
    stages = Job(spark, str(tmp_path)).stages
    partial_run = run_taxi(spark, tiny_dir, str(tmp_path), "green", until="features")
    assert sorted_rows(partial_run, "branch", "stage") == [
        ("green", "clean"),
        ("green", "features"),
    ]
    stage_paths = {name: stages.folders(name) for name in stages.tables()}

    resumed_run = run_taxi(spark, tiny_dir, str(tmp_path), "green")
    assert sorted_rows(resumed_run, "branch", "stage") == [
        ("green", s) for s in ("clean", "features", "final", "load")
    ]
    assert {name: stages.folders(name) for name in stage_paths} == stage_paths

    with pytest.raises(MissingTableError, match="needs yellow_final, fhvhv_clean"):
        run_taxi(spark, tiny_dir, str(tmp_path), "ml")
    assert not stages.exists("green_ml")
