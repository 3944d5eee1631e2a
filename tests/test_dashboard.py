"""Test chart requests, row-level security, ad-hoc SQL and the CLI."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.errors import ParseException

from headway import cli
from headway.dashboard.access import RowPolicy, RowFilterRule, run_sql
from headway.dashboard.charts import chart_metric_query
from headway.dashboard.filters import Filter, TimeRange
from headway.dashboard.request import ChartRequest, RequestError, run_chart
from tests.support import physical_plan, sorted_rows, settings

RIDES = [
    ("Airport", datetime(2024, 1, 31, 23), 4.0, True),
    ("Airport", datetime(2024, 2, 1), 1.0, False),
    ("Airport", datetime(2024, 3, 1), 2.0, None),
    ("Airport", datetime(2024, 3, 10, 2, 30), 3.0, True),
    ("dock", datetime(2024, 3, 5), 7.0, False),
    (None, datetime(2024, 2, 2), None, None),
]
FARES = {
    "metrics": {"fares": {"reducer": "sum", "column": "fare"}},
    "series": ["zone"],
    "time_column": "time",
}
THIS_MONTH = {
    "as_of": "2024-03-15",
    "time_ranges": {"now": {"mode": "current", "unit": "month"}},
}


@pytest.fixture
def rides(table):
    return table(RIDES, "zone string, time timestamp_ntz, fare double, shared boolean")


def test_all_filter_operators(rides):
    expected_counts = {
        ("fare", "==", 2): 1,
        ("fare", "!=", 2): 4,
        ("fare", "<", 2): 1,
        ("fare", "<=", 2): 2,
        ("fare", ">", 2): 3,
        ("time", ">=", datetime(2024, 3, 10, 2, 31)): 0,
        ("zone", "like", "A%"): 4,
        ("zone", "not like", "a%"): 5,
        ("zone", "ilike", "D_CK"): 1,
        ("zone", "not ilike", "a%"): 1,
        ("zone", "in", ("dock", "x")): 1,
        ("zone", "not in", ("dock",)): 4,
        ("zone", "is null"): 1,
        ("zone", "is not null"): 5,
        ("shared", "is true"): 2,
        ("shared", "is false"): 2,
    }
    assert {
        spec: len(rides.filter(Filter(*spec).condition()).collect())
        for spec in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    ("spec", "start", "end"),
    [
        (("last", "month", 1), "2024-02-29 08:00", "2024-03-31 08:00"),
        (("next", "1h", 17), "2024-03-31 08:00", "2024-04-01 01:00"),
        (("previous", "week"), "2024-03-18", "2024-03-25"),
        (("previous", "year"), "2023-01-01", "2024-01-01"),
        (("current", "quarter"), "2024-01-01", "2024-04-01"),
        (("current", "day"), "2024-03-31", "2024-04-01"),
    ],
)
def test_relative_time_ranges(spec, start, end):
    assert TimeRange.relative("2024-03-31 08:00", *spec) == TimeRange(
        *map(datetime.fromisoformat, (start, end))
    )


def test_time_range_shifts_to_previous_period_or_custom_start():
    period = TimeRange(datetime(2024, 3, 5), datetime(2024, 3, 8))
    assert period.earlier(period.length()) == TimeRange(
        datetime(2024, 3, 2), datetime(2024, 3, 5)
    )
    assert period.earlier(period.since(datetime(2024, 1, 1))) == TimeRange(
        datetime(2024, 1, 1), datetime(2024, 1, 4)
    )


@pytest.mark.parametrize("grain", [{}, {"grain": "month"}])
def test_offset_reads_rows_before_time_range(rides, grain):
    offsets = {"before": {"count": 1, "unit": "month"}}
    request = ChartRequest.from_dict(
        {**FARES, **THIS_MONTH, **grain, "offsets": offsets}
    )
    assert sorted_rows(run_chart(rides, request), "zone", "fares", "fares_before") == [
        ("Airport", 5, 1),
        ("dock", 7, None),
    ]


def test_steps_are_applied_in_order(rides):
    cumulative = {"operation": "cumulative", "columns": {"fares": "fares"}}
    skip = {"operation": "skip_first", "entries": 1}

    def run_steps(*steps):
        request = ChartRequest.from_dict(
            {**FARES, "grain": "month", "series_limit": 1, "steps": steps}
        )
        return sorted_rows(run_chart(rides, request), "period", "fares")

    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    assert run_steps(cumulative, skip) == [(february, 5), (march, 10)]
    assert run_steps(skip, cumulative) == [(february, 1), (march, 6)]


def test_chart_supports_sorted_pivot(rides):
    pivot = {
        "operation": "pivot",
        "index": ["period"],
        "columns": ["zone"],
        "header": "{value}",
    }
    pivot["metrics"] = {"fares": {"reducer": "sum", "column": "fares"}}
    page = {"operation": "page", "ascending": {"period": False}, "size": 1}
    chart = run_chart(
        rides,
        ChartRequest.from_dict({**FARES, "grain": "month", "steps": [pivot, page]}),
    )
    assert chart.first().asDict() == {
        "place": 1,
        "period": date(2024, 3, 1),
        "<NULL>": None,
        "Airport": 5,
        "dock": 7,
    }


@pytest.mark.parametrize(
    "mistake",
    [
        {"series": ["colour"]},
        {"filters": [{"column": "colour", "test": "is null"}]},
        {"having": [{"column": "fare", "test": ">", "value": 1}]},
        {"filters": [{"column": "fare", "test": "about", "value": 1}]},
        {"metrics": {"x": {"reducer": "custom", "column": "sum(colour)"}}},
        {"steps": [{"operation": "explode"}]},
        {
            "grain": "day",
            "steps": [{"operation": "cumulative", "columns": {"colour": "x"}}],
        },
        {"grain": "fortnight"},
        {"offsets": {"before": {"count": 1, "unit": "month"}}},
        {"time_ranges": THIS_MONTH["time_ranges"]},
        {"colour": "red"},
    ],
)
def test_rejects_invalid_request(rides, mistake):
    with pytest.raises(RequestError):
        run_chart(rides, ChartRequest.from_dict({**FARES, **mistake}))


def test_chart_prunes_columns_and_pushes_down_time_filter(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(
            chart_metric_query(
                spark, tiny_dir, ranges={"october": ("previous", "month", 1)}
            )
        )
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "fhv_trips" in line
    ]
    assert "GreaterThanOrEqual(pickup_datetime,2024-10-01T00:00)" in scan
    assert "driver_pay" not in scan and "zone_shape" not in plan


def test_row_policy_combines_grouped_rules_with_or_and_rejects_unknown_roles(rides):
    rules = [
        ("area", "zone = 'dock'"),
        ("area", "shared"),
        (None, "fare > 3"),
        (None, "fare < 100"),
    ]
    policy = RowPolicy(
        ["admin", "clerk"], [RowFilterRule("clerk", *rule) for rule in rules]
    )
    assert sorted_rows(policy.visible_to("clerk", rides), "fare") == [(4,), (7,)]
    assert policy.visible_to("admin", rides).count() == len(RIDES)
    with pytest.raises(PermissionError):
        policy.visible_to("guest", rides)
    with pytest.raises(ValueError, match="unknown roles"):
        RowPolicy(["admin"], policy.rules)


def test_sql_binds_tables_and_parameters_without_leaking_temp_views(spark, rides):
    query = "SELECT fare, '{x}' FROM rides WHERE zone = :zone ORDER BY fare DESC; "
    assert sorted_rows(
        run_sql(spark, {"rides": rides}, query, {"zone": "Airport"}, row_cap=2)
    ) == [(3, "{x}"), (4, "{x}")]
    assert not spark.catalog.tableExists("rides")


@pytest.mark.parametrize(
    "statement", ["DROP TABLE rides", "INSERT INTO rides SELECT * FROM rides"]
)
def test_sql_rejects_non_query_statements(spark, rides, statement):
    with pytest.raises(ParseException):
        run_sql(spark, {"rides": rides}, statement)


@pytest.mark.parametrize(
    "query", ["SELECT * FROM {}", "SELECT (SELECT count(*) FROM {}) FROM rides"]
)
def test_sql_rejects_direct_file_access(spark, rides, tiny_dir, query):
    with pytest.raises(PermissionError, match="may read only rides"):
        run_sql(
            spark,
            {"rides": rides},
            query.format(f"parquet.`{tiny_dir}/taxi_zones.parquet`"),
        )


def test_open_ended_range_is_allowed_only_without_offsets(rides):
    request = {"metrics": {"n": {"reducer": "count"}}, "time_column": rides.columns[1]}
    request["time_ranges"] = {"early": {"end": "2024-02-01"}}
    assert sorted_rows(
        run_chart(rides.filter("zone = 'Airport'"), ChartRequest.from_dict(request))
    ) == [("early", 1)]
    with pytest.raises(RequestError, match="both a start and an end"):
        ChartRequest.from_dict(
            {**request, "offsets": {"before": {"count": 1, "unit": "day"}}}
        )


def test_cli_publishes_and_queries_table(spark, tiny_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    cli.main(
        [
            "run",
            "subway_trips_etl",
            "--input",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--set",
            "fare=3.25",
        ]
    )
    capsys.readouterr()
    cli.main(
        [
            "sql",
            "SELECT max(fare_per_trip) * :n FROM trips",
            "--set",
            "n=2",
            *warehouse_args,
        ]
    )
    assert "6.5" in capsys.readouterr().out

    request_path = tmp_path / "request.json"
    request_path.write_text(
        json.dumps(
            {"metrics": {"fare": {"reducer": "median", "column": "fare_per_trip"}}}
        )
    )
    cli.main(
        [
            "chart",
            "trips",
            str(request_path),
            "--export",
            f"{tmp_path}/chart",
            *warehouse_args,
        ]
    )
    assert [part.read_text() for part in (tmp_path / "chart").glob("*.csv")] == [
        "fare\n3.25\n"
    ]

    with pytest.raises(SystemExit, match="unexpected keyword argument 'colour'"):
        cli.main(
            ["run", "subway_top_routes", "--input", tiny_dir, "--set", "colour=red"]
        )
