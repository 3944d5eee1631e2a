"""Transformations for the yellow and green taxi jobs: cleaning, feature engineering and outlier removal.

Rule order matters: each statistic is computed only from the trips that passed the preceding rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, month, rint, weekday, when

from headway.functions.columns import all_of, any_of, first_match, holds, all_not_null
from headway.functions.numbers import sum_columns, rate
from headway.functions.times import is_weekend, seconds_between, timestamp_ntz_literal
from headway.operators.duplicates import count_copies, repeat_rows
from headway.operators.impute import impute_mode
from headway.operators.joins import lookup_join
from headway.operators.quantiles import quantiles
from headway.operators.reshape import (
    stack_columns,
    union_all,
    union_common,
    filter_without_pushdown,
)
from headway.plans.zones import AIRPORT_ZONES, TRIP_ENDS, ZONE_PAIR, label_trip_ends
from headway.scratch import materialize

# Codes and amounts from the taximeter data dictionary.
UNKNOWN_RATE_CODE = 99
NO_CHARGE_PAYMENT = 3
UNKNOWN_PAYMENT = 5
PASSENGER_RANGE = (1, 6)
CONGESTION_SURCHARGE = 2.5
AIRPORT_FEE = 1.75
METER_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

UNKNOWN_LABEL = "Undefined"

# Speed thresholds in mph, and the fraction of the median speed below which a trip is flagged as congested.
MIN_SPEED_MPH = 5
MAX_SPEED_MPH = 70
CONGESTED_FRACTION = 0.5

# A trip is published only if each of these measures is between its lower bound and the fleet's trim quantile.
MEASURE_LOWER_BOUNDS = {"duration_min": 0.1, "trip_distance": 0.01, "fare_amount": 1.0}
TRIM_QUANTILE = 0.99


@dataclass(frozen=True)
class FleetConfig:
    """Schema and cleaning settings for a metered taxi fleet.

    A table may also union several `members`, identified by its `fleet` column. Statistics are then computed per member.
    """

    name: str
    table: str
    pickup: str
    dropoff: str
    charges: Sequence[str]
    defaults: Mapping[str, int]
    first_year: int | None = None
    filled_by_mode: Sequence[str] = ()
    unused: Sequence[str] = ()
    members: Sequence[str] = ()

    @property
    def tag(self) -> list[str]:
        """Additional grouping columns that keep every statistic separate per fleet."""
        return ["fleet"] if self.members else []

    def common_names(self, trips: DataFrame) -> DataFrame:
        """Rename the fleet's timestamp columns to `pickup_datetime` and `dropoff_datetime`."""
        return trips.withColumnsRenamed(
            {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}
        )


YELLOW = FleetConfig(
    name="yellow",
    table="yellow_trips",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    charges=(*METER_CHARGES, "airport_fee"),
    defaults={"ratecodeid": UNKNOWN_RATE_CODE},
    first_year=2024,
)
GREEN = FleetConfig(
    name="green",
    table="green_trips",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    charges=METER_CHARGES,
    defaults={"ratecodeid": UNKNOWN_RATE_CODE, "payment_type": UNKNOWN_PAYMENT},
    filled_by_mode=("trip_type",),
    unused=("ehail_fee",),
)
FLEETS = (YELLOW, GREEN)
# Union of all fleets: their common columns, plus the sum of the fleet-specific charges in `_own_charges`.
_COMBINED_FLEET = FleetConfig(
    name="stacked",
    table="",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    charges=(*METER_CHARGES, "_own_charges"),
    defaults={},
    members=[fleet.name for fleet in FLEETS],
)


def clean_trips(raw: DataFrame, zones: DataFrame, fleet: FleetConfig) -> DataFrame:
    """Drop duplicate, out-of-range and invalid trips, repair the rest and add zone labels."""
    fare_checked, valid_trips = _materialize_validated_trips(
        _deduplicate_trips(raw, fleet), raw.filter(_is_in_date_range(fleet)), fleet
    )
    return label_trip_ends(
        impute_fields(valid_trips, fleet, fit_on=fare_checked), zones, UNKNOWN_LABEL
    )


def build_publishable_trips(
    raw: DataFrame, zones: DataFrame, fleet: FleetConfig
) -> DataFrame:
    """Return the same rows as chaining `clean_trips`, `add_features` and `trim_extremes`, without writing stages."""
    return _build_publishable(
        _deduplicate_trips(raw, fleet),
        raw.filter(_is_in_date_range(fleet)),
        zones,
        fleet,
    )


def build_combined_publishable_trips(
    raw_dfs: Sequence[DataFrame], zones: DataFrame, ends: Sequence[str] = TRIP_ENDS
) -> DataFrame:
    """Return the `build_publishable_trips` rows of all `FLEETS`, with their common columns and a `fleet` column.

    Each statistic is computed for all fleets in a single pass. Zone labels are added only for the given `ends`.
    """
    deduplicated, in_date_range = {}, {}
    for fleet, raw in zip(FLEETS, raw_dfs, strict=True):
        fleet_charges = sum_columns(
            [
                lit(0.0),
                *(F.abs(name) for name in fleet.charges if name not in METER_CHARGES),
            ]
        )
        repaired = _repair_fleet_specific_fields(
            _deduplicate_trips(raw, fleet), fleet
        ).withColumn("_own_charges", fleet_charges)
        deduplicated[fleet.name] = fleet.common_names(repaired)
        in_date_range[fleet.name] = raw.filter(_is_in_date_range(fleet))
    combined_dfs = (
        union_common(dfs_by_fleet, "fleet")
        for dfs_by_fleet in (deduplicated, in_date_range)
    )
    return _build_publishable(*combined_dfs, zones, _COMBINED_FLEET, ends).drop(
        "_own_charges"
    )


def _build_publishable(
    deduplicated: DataFrame,
    in_date_range: DataFrame,
    zones: DataFrame,
    fleet: FleetConfig,
    ends: Sequence[str] = TRIP_ENDS,
) -> DataFrame:
    """Validate, enrich and trim trips. No statistic needs imputed fields or zone labels, so join them once, last."""
    fare_checked, valid_trips = _materialize_validated_trips(
        deduplicated, in_date_range, fleet
    )
    trimmed = trim_extremes(
        add_features(valid_trips, fleet),
        fit_on=_with_duration_and_speed(valid_trips, fleet),
        by=fleet.tag,
    )
    labelled = label_trip_ends(
        impute_fields(trimmed, fleet, fit_on=fare_checked), zones, UNKNOWN_LABEL, ends
    )
    feature_columns = trimmed.columns[len(valid_trips.columns) :]
    return labelled.select(*labelled.drop(*feature_columns).columns, *feature_columns)


def _deduplicate_trips(raw: DataFrame, fleet: FleetConfig) -> DataFrame:
    return raw.filter(_is_in_date_range(fleet)).distinct().drop(*fleet.unused)


def _materialize_validated_trips(
    deduplicated: DataFrame, in_date_range: DataFrame, fleet: FleetConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize the deduplicated trips after fare validation. Return all of them and the valid subset."""
    fare_checked = materialize(
        validate_fares(deduplicated, fleet, in_date_range), "distinct-trips"
    )
    return fare_checked, validate_distances(fare_checked, fleet.tag).filter(
        "reason IS NULL"
    ).drop("reason")


def _is_in_date_range(fleet: FleetConfig) -> Column:
    if fleet.first_year is None:
        return lit(True)
    return col(fleet.pickup).isNull() | (
        col(fleet.pickup) >= timestamp_ntz_literal(f"{fleet.first_year}-01-01")
    )


def impute_fields(trips: DataFrame, fleet: FleetConfig, fit_on: DataFrame) -> DataFrame:
    """Impute missing or invalid values in manually entered fields, using modes computed from `fit_on`."""
    impute_by_fleet = partial(
        impute_mode,
        fit_on=fit_on,
        parts=[col("fleet") == name for name in fleet.members],
    )
    for column in fleet.filled_by_mode:
        trips = impute_by_fleet(trips, column)
    trips = impute_by_fleet(
        trips,
        "store_and_fwd_flag",
        valid=col("store_and_fwd_flag").isin("Y", "N"),
        default="N",
    )
    count_is_valid = col("passenger_count").between(*PASSENGER_RANGE)
    zone_keys = [*fleet.tag, "pulocationid"]
    return impute_mode(
        trips, "passenger_count", zone_keys, count_is_valid, default=1, fit_on=fit_on
    )


def _repair_fleet_specific_fields(trips: DataFrame, fleet: FleetConfig) -> DataFrame:
    filled = trips.fillna(dict(fleet.defaults)) if fleet.defaults else trips
    return repair_airport_fee(filled) if "airport_fee" in fleet.charges else filled


def validate_fares(
    trips: DataFrame, fleet: FleetConfig, fit_on: DataFrame
) -> DataFrame:
    """Repair codes, fees and fares, and add a rejection `reason` that is null for valid fares.

    A zero fare requires the "no charge" code. A negative fare is a sign error only if the charges match the total.
    """
    trips = repair_route_surcharge(
        _repair_fleet_specific_fields(trips, fleet), fit_on, by=fleet.tag
    )
    fare = col("fare_amount")
    charged_cents = sum_columns(rint(F.abs(charge) * 100) for charge in fleet.charges)
    matches_total = holds(charged_cents == rint(col("total_amount") * -100))
    reason = first_match(
        [
            (
                (fare == 0) & ~col("payment_type").eqNullSafe(NO_CHARGE_PAYMENT),
                "zero_fare",
            ),
            ((fare < 0) & ~matches_total, "negative_fare"),
        ]
    )
    amount_columns = (*fleet.charges, "total_amount")
    corrected_amounts = {
        name: when(fare < 0, F.abs(name)).otherwise(col(name))
        for name in amount_columns
    }
    return trips.withColumns({"reason": reason, **corrected_amounts})


def validate_distances(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Impute zero distances between different zones with the route median, or set a rejection `reason` if none."""
    distance = col("trip_distance")
    route_keys = [*by, *ZONE_PAIR]
    valid_trips = trips.filter(
        col("reason").isNull() & (distance > 0) & all_not_null(*ZONE_PAIR)
    )
    route_medians = materialize(
        quantiles(valid_trips, distance, {"_usual": 0.5}, route_keys), "route-lengths"
    )
    needs_imputation = (distance == 0) & (col("pulocationid") != col("dolocationid"))
    updates = {
        "reason": coalesce(
            "reason", when(needs_imputation & col("_usual").isNull(), "zero_distance")
        ),
        "trip_distance": when(needs_imputation, col("_usual")).otherwise(distance),
    }
    return (
        lookup_join(trips, route_medians, route_keys)
        .withColumns(updates)
        .drop("_usual")
    )


def repair_route_surcharge(
    trips: DataFrame,
    fit_on: DataFrame,
    amount: float = CONGESTION_SURCHARGE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Set the congestion surcharge to `amount` on every route where a trip in `fit_on` paid it, and to 0 elsewhere."""
    has_surcharge = col("congestion_surcharge") == amount
    route_keys = [*by, *ZONE_PAIR]
    surcharged_routes = (
        fit_on.filter(has_surcharge)
        .select(*route_keys)
        .distinct()
        .withColumn("_due", lit(True))
    )
    surcharge = when(has_surcharge | col("_due"), amount).otherwise(0.0)
    return (
        lookup_join(trips, surcharged_routes, route_keys)
        .withColumn("congestion_surcharge", surcharge)
        .drop("_due")
    )


def repair_airport_fee(trips: DataFrame, amount: float = AIRPORT_FEE) -> DataFrame:
    """Replace an airport fee that is neither 0 nor `amount` with the expected fee for the pickup zone."""
    fee = col("airport_fee")
    expected_fee = when(col("pulocationid").isin(*AIRPORT_ZONES), amount).otherwise(0.0)
    return trips.withColumn(
        "airport_fee", when((fee == 0) | (fee == amount), fee).otherwise(expected_fee)
    )


def _with_duration_and_speed(trips: DataFrame, fleet: FleetConfig) -> DataFrame:
    """Add `duration_min` and `average_speed`, which is 0 unless both distance and duration are positive."""
    distance = col("trip_distance")
    hours = col("duration_min") / 60
    with_duration = trips.withColumn(
        "duration_min", seconds_between(fleet.pickup, fleet.dropoff) / 60
    )
    return with_duration.withColumn(
        "average_speed", when(distance > 0, rate(distance, hours)).otherwise(0.0)
    )


def add_features(cleaned: DataFrame, fleet: FleetConfig) -> DataFrame:
    """Add duration, calendar fields, speed, median speed per pickup zone and hour, a congestion flag and fare rates."""
    group_keys = (*fleet.tag, "pulocationid", "pickup_hour")
    calendar_columns = calendar_fields(fleet.pickup, fleet.dropoff)
    with_speed = _with_duration_and_speed(cleaned, fleet).withColumns(calendar_columns)
    median_speeds = quantiles(
        with_speed.filter(all_not_null(*group_keys)),
        "average_speed",
        {"median_speed": 0.5},
        group_keys,
        continuous=True,
    )
    return lookup_join(with_speed, median_speeds, group_keys).select(
        *cleaned.columns,
        "duration_min",
        *calendar_columns,
        "average_speed",
        "median_speed",
        is_congested().alias("is_congestion"),
        rate("fare_amount", "trip_distance").alias("fare_per_mile"),
        rate("fare_amount", "duration_min").alias("fare_per_minute"),
    )


def calendar_fields(pickup: str, dropoff: str) -> dict[str, Column]:
    """Return expressions for the pickup hour, weekday, month and weekend flag, and the dropoff hour."""
    return {
        "pickup_hour": hour(pickup),
        "pickup_dayofweek": weekday(pickup),
        "pickup_month": month(pickup),
        "dropoff_hour": hour(dropoff),
        "is_weekend": is_weekend(pickup),
    }


def is_congested() -> Column:
    """Check whether `average_speed` is below `MIN_SPEED_MPH` or far below the `median_speed` for the zone and hour."""
    speed = col("average_speed")
    is_slow = (speed < MIN_SPEED_MPH) | (
        speed < col("median_speed") * CONGESTED_FRACTION
    )
    return holds(is_slow & (speed <= MAX_SPEED_MPH))


def _is_within_bounds(
    featured: DataFrame, level: float = TRIM_QUANTILE, by: Sequence[str] = ()
) -> Column:
    measures = stack_columns(featured, list(MEASURE_LOWER_BOUNDS), keep=by)
    conditions = [
        col(name) >= lower_bound for name, lower_bound in MEASURE_LOWER_BOUNDS.items()
    ]
    for *group_values, name, upper_bound in quantiles(
        measures, "value", {"ceiling": level}, [*by, "column_name"]
    ).collect():
        key_mismatches = (col(key) != value for key, value in zip(by, group_values))
        conditions.append(any_of([*key_mismatches, col(name) <= upper_bound]))
    return (
        all_of(conditions)
        & (col("total_amount") >= 0)
        & (col("average_speed") <= MAX_SPEED_MPH)
    )


def trim_extremes(
    featured: DataFrame,
    level: float = TRIM_QUANTILE,
    fit_on: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Drop duration, distance, fare and speed outliers, and replace `extra` with its absolute value.

    Upper bounds are quantiles of `fit_on`, if given. They are inlined as literals, so `by` must have low cardinality.
    """
    within_bounds = _is_within_bounds(featured if fit_on is None else fit_on, level, by)
    return featured.filter(within_bounds).withColumn("extra", F.abs("extra"))


def get_rejected_trips(raw: DataFrame, fleet: FleetConfig) -> DataFrame:
    """Return each rejected trip with its original values and the `reason` for the first rule it failed."""
    with_counts = materialize(count_copies(raw), "distinct-trips")
    duplicates = repeat_rows(with_counts, col("copies") - 1).withColumn(
        "reason", lit("duplicate")
    )
    out_of_range = with_counts.filter(~_is_in_date_range(fleet)).withColumn(
        "reason", lit(f"before_{fleet.first_year}")
    )

    in_date_range = with_counts.filter(_is_in_date_range(fleet)).withColumns(
        {f"_raw_{name}": col(name) for name in raw.columns}
    )
    validated = _with_duration_and_speed(
        validate_distances(validate_fares(in_date_range, fleet, in_date_range)), fleet
    )
    outlier_reason = when(
        ~holds(_is_within_bounds(validated.filter("reason IS NULL"))), "extreme"
    )
    original_columns = (col(f"_raw_{name}").alias(name) for name in raw.columns)
    classified = validated.select(
        *original_columns, coalesce("reason", outlier_reason).alias("reason")
    )
    rejected_dfs = (
        duplicates,
        out_of_range,
        filter_without_pushdown(classified, all_not_null("reason")),
    )
    return union_all(df.select(*raw.columns, "reason") for df in rejected_dfs)
