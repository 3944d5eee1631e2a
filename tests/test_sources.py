"""Tests for the Parquet and CSV readers, the table store and the JDBC sink."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from headway.dashboard.transfers import import_csv
from headway.operators.reshape import MissingColumnError
from headway.plans.bus import convert_feeds
from headway.scratch import materialize, get_shared_dir
from headway.sources.delimited import LOSSLESS_DIALECT, Dialect, read_csv, write_csv
from headway.sources.jdbc import JdbcWarehouse
from headway.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, build_schema
from headway.sources.store import MissingTableError, TableExistsError, TableStore
from headway.sources.tables import read_parquet
from tests.support import assert_same_rows, sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/store")


def test_read_parquet_enforces_declared_schema(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    pq.write_table(
        pa.table(
            {
                "extra": [0, 0],
                "Fare": [1.5, math.nan],
                "ID": pa.array([1, 2], pa.int32()),
            }
        ),
        path,
    )
    df = read_parquet(spark, path, build_schema(id=LONG, fare=DOUBLE))
    assert df.dtypes == [("id", "bigint"), ("fare", "double")]
    assert sorted_rows(df) == [(1, 1.5), (2, None)]
    with pytest.raises(MissingColumnError, match="lacks tip"):
        read_parquet(spark, path, build_schema(id=LONG, tip=DOUBLE))


def test_csv_round_trip_is_lossless(spark, table, tmp_path):
    # Synthetic edge cases for quoting, escaping, encoding and null handling.
    texts = [
        "",
        None,
        " a ",
        "a,b",
        'say "x"',
        '""',
        "back\\",
        'a\\"b',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#x",
        "é🚌",
        "NA",
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    rows = [
        (text, i / 3, timestamp, date(2024, 1, 1 + i), text)
        for i, text in enumerate(texts)
    ]
    source_df = table(
        [*rows, (None,) * 5],
        "first string, x double, time timestamp_ntz, day date, last string",
    )
    write_csv(source_df, f"{tmp_path}/out")
    assert sorted_rows(
        read_csv(spark, f"{tmp_path}/out", source_df.schema, LOSSLESS_DIALECT)
    ) == sorted_rows(source_df)


def test_write_csv_escapes_formulas_and_serializes_arrays(table, tmp_path):
    df = table([("@x", -1, [1, 2])], "`=sum` string, n int, list array<int>")
    write_csv(df, f"{tmp_path}/out", escape_formulas=True)
    (part_file,) = Path(tmp_path, "out").glob("*.csv")
    assert part_file.read_text() == "'=sum,n,list\n'@x,-1,\"[1,2]\"\n"


def test_import_csv_uses_custom_dialect(spark, store, tmp_path):
    upload_path = tmp_path / "upload.csv"
    lines = [
        " Name ;Unused;COUNT ;Seen",
        " Théâtre ;x;3;31.12.2024",
        "NA;x;many;soon",
        '"a;b";x;;NA',
    ]
    upload_path.write_text("\n".join(lines), encoding="latin-1")
    legacy_dialect = Dialect(
        delimiter=";",
        encoding="ISO-8859-1",
        null_tokens=("NA",),
        time_format="dd.MM.yyyy",
    )
    loaded_df = import_csv(
        spark,
        str(upload_path),
        build_schema(count=INT, name=TEXT, seen=DATE),
        store,
        "upload",
        legacy_dialect,
    )
    assert sorted_rows(loaded_df) == [
        (3, " Théâtre ", date(2024, 12, 31)),
        (None, "a;b", None),
        (None, None, None),
    ]
    with pytest.raises(MissingColumnError, match="lacks colour"):
        read_csv(spark, str(upload_path), build_schema(colour=TEXT), legacy_dialect)


def test_convert_feeds_preserves_all_rows_and_overwrites_table(store, tmp_path):
    csv_path = tmp_path / "speeds.csv"
    header = (
        "average_speed,line_no,route_id,borough,trip_type,day_period,report_month\n"
    )
    csv_path.write_text(
        header + "8.5,1,B1,,Local,Peak,2024-02-01\ninf,2,B1,,,,\nn/a,3\n"
    )
    for _ in range(2):
        convert_feeds({"speeds": str(csv_path)}, store)
    actual = sorted_rows(
        store.read("speeds"), "line_no", "report_month", "average_speed"
    )
    assert actual == [(1, date(2024, 2, 1), 8.5), (2, None, None), (3, None, None)]


def test_load_supports_fail_replace_and_append_modes(spark, store):
    with pytest.raises(MissingTableError):
        store.read("t")
    store.load("t", spark.range(5), "fail")
    snapshot_df = store.read("t")
    store.load("t", spark.range(2), "replace")
    store.load("t", spark.range(1), "append")
    with pytest.raises(TableExistsError):
        store.load("t", spark.range(9), "fail")

    assert sorted_rows(store.read("t")) == [(0,), (0,), (1,)]
    assert snapshot_df.count() == 5
    assert (store.tables(), len(store.folders("t")), len(store.superseded("t"))) == (
        ["t"],
        2,
        1,
    )


def test_failed_load_leaves_table_unchanged(spark, store):
    store.load("t", spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    for mode in ("replace", "append"):
        with pytest.raises(Exception, match="lost"):
            store.load("t", failing_df, mode)
    with pytest.raises(ValueError, match="cannot append"):
        store.load("t", spark.range(1).selectExpr("string(id) AS id"), "append")
    with pytest.raises(ValueError, match="only letters"):
        store.load("../elsewhere", spark.range(1))
    assert_same_rows(store.read("t"), spark.range(3))

    assert store.superseded("t") == []
    store.load("t", spark.range(1), "append")
    assert len(store.superseded("t")) == 2


def test_partitioned_loads_preserve_column_order_with_empty_batch(table, store):
    df = table([("a", 1), (None, 2)], "part string, x int")
    for batch_df in (df.limit(0), df, df):
        store.load("t", batch_df, "append", partition_by=["part"])
    assert_same_rows(store.read("t"), df.union(df))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_jdbc_sink_passes_save_mode_and_batch_options_to_spark():
    # Dummy URL and credentials; Spark is mocked, so no connection is opened.
    warehouse = JdbcWarehouse(
        MagicMock(),
        "jdbc:example://db",
        {"password": "made-up"},
        batch_size=10,
        connections=2,
    )
    mock_df = MagicMock()
    warehouse.load("trips", mock_df, "replace")
    expected_options = {"password": "made-up", "batchsize": "10", "numPartitions": "2"}
    mock_df.write.jdbc.assert_called_once_with(
        "jdbc:example://db", "trips", "overwrite", expected_options
    )
    assert "made-up" not in repr(warehouse)

    mock_df.write.jdbc.side_effect = AnalysisException(
        "Table or view 'trips' already exists"
    )
    with pytest.raises(TableExistsError):
        warehouse.load("trips", mock_df, "fail")
