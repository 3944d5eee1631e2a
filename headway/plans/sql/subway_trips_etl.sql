SELECT subway_trips.* REPLACE (
    to_timestamp(start_time) AT TIME ZONE 'America/New_York' AS start_time,
    to_timestamp(last_observed) AT TIME ZONE 'America/New_York' AS last_observed,
    to_timestamp(coalesce(marked_past, last_observed)) AT TIME ZONE 'America/New_York' AS marked_past,
    try_cast(regexp_extract(service_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS service_date
), 2.9::DOUBLE AS fare_per_trip, seconds / 3600 AS trip_duration_hours
FROM subway_trips LEFT JOIN ${subway_run_spans} USING (trip_uid)
