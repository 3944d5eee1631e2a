"""The declared schema of each raw table. Times are local wall-clock times unless they are epoch seconds."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SHAPE = ArrayType(ArrayType(ArrayType(build_schema(x=DOUBLE, y=DOUBLE))))

_METER_COLUMNS = {
    "passenger_count": INT,
    "trip_distance": DOUBLE,
    "ratecodeid": INT,
    "store_and_fwd_flag": TEXT,
    "pulocationid": LONG,
    "dolocationid": LONG,
    "payment_type": INT,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "congestion_surcharge": DOUBLE,
}

SCHEMAS = {
    "yellow_trips": build_schema(
        vendorid=INT,
        tpep_pickup_datetime=TIME,
        tpep_dropoff_datetime=TIME,
        **_METER_COLUMNS,
        airport_fee=DOUBLE,
        total_amount=DOUBLE,
    ),
    "green_trips": build_schema(
        vendorid=INT,
        lpep_pickup_datetime=TIME,
        lpep_dropoff_datetime=TIME,
        **_METER_COLUMNS,
        total_amount=DOUBLE,
        ehail_fee=DOUBLE,
        trip_type=INT,
    ),
    "fhv_trips": build_schema(
        hvfhs_license_num=TEXT,
        originating_base_num=TEXT,
        request_datetime=TIME,
        on_scene_datetime=TIME,
        pickup_datetime=TIME,
        dropoff_datetime=TIME,
        pulocationid=LONG,
        dolocationid=LONG,
        trip_miles=DOUBLE,
        trip_time=LONG,
        base_passenger_fare=DOUBLE,
        tolls=DOUBLE,
        bcf=DOUBLE,
        sales_tax=DOUBLE,
        congestion_surcharge=DOUBLE,
        airport_fee=DOUBLE,
        tips=DOUBLE,
        driver_pay=DOUBLE,
        shared_request_flag=TEXT,
        shared_match_flag=TEXT,
        access_a_ride_flag=TEXT,
        wav_request_flag=TEXT,
        wav_match_flag=TEXT,
    ),
    "taxi_zones": build_schema(
        locationid=LONG,
        borough=TEXT,
        zone_name=TEXT,
        service_zone=TEXT,
        zone_shape=SHAPE,
    ),
    "subway_trips": build_schema(
        trip_uid=TEXT,
        trip_id=TEXT,
        route_id=TEXT,
        direction_id=INT,
        start_time=LONG,
        vehicle_id=TEXT,
        last_observed=LONG,
        marked_past=LONG,
        num_updates=INT,
        num_schedule_changes=INT,
        num_schedule_rewrites=INT,
        service_date=TEXT,
    ),
    "subway_stops": build_schema(
        trip_uid=TEXT,
        stop_id=TEXT,
        track=TEXT,
        arrival_time=LONG,
        departure_time=LONG,
        last_observed=LONG,
        marked_past=LONG,
        service_date=TEXT,
    ),
    "subway_stations": build_schema(
        stop_id=TEXT, stop_name=TEXT, borough=TEXT, stop_lat=DOUBLE, stop_lon=DOUBLE
    ),
    "subway_archives": build_schema(
        file_name=TEXT, landed_at=TIME, file_bytes=BinaryType()
    ),
    "bus_facts": build_schema(
        line_no=LONG,
        feed=TEXT,
        route_id=TEXT,
        borough=TEXT,
        trip_type=TEXT,
        day_period=TEXT,
        report_month=DATE,
        number_of_customers=DOUBLE,
        additional_travel_time=DOUBLE,
        wait_assessment=DOUBLE,
        average_speed=DOUBLE,
        scheduled_number_of_buses=DOUBLE,
        actual_number_of_buses=DOUBLE,
        service_delivered=DOUBLE,
    ),
    "bus_timepoints": build_schema(
        line_no=LONG,
        route_id=TEXT,
        stop_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        georeference=TEXT,
        geodetic=TEXT,
    ),
    "bus_lanes": build_schema(
        segment_id=LONG,
        the_geom=TEXT,
        street=TEXT,
        boro=TEXT,
        facility=TEXT,
        trafdir=TEXT,
        rw_type=TEXT,
        lane_hours=TEXT,
        lane_days=TEXT,
        lane_width=TEXT,
        lane_color=TEXT,
        lane_type1=TEXT,
        lane_type2=TEXT,
        sbs_route1=TEXT,
        sbs_route2=TEXT,
        sbs_route3=TEXT,
        last_updat=TEXT,
        chron_id_1=TEXT,
        year1=INT,
        year2=INT,
        year3=INT,
        shape_leng=DOUBLE,
        shape_le_1=DOUBLE,
    ),
    "countries": build_schema(admin_name=TEXT, iso_a2=TEXT, country_shape=SHAPE),
}
