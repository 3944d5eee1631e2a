-- The raw stop events with wall-clock times, a typed date, station, borough and imputed dwell time.
WITH local_times AS (
    SELECT trip_uid, stop_id, track,
           to_timestamp(COLUMNS('^(arrival_time|departure_time|last_observed|marked_past)$'))
               AT TIME ZONE 'America/New_York' AS '\1',
           try_cast(regexp_extract(service_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS service_date,
           borough, regexp_replace(stop_id, '[NS]$', '') AS station
    FROM subway_stops LEFT JOIN subway_stations USING (stop_id)
), measured AS (
    SELECT *, epoch(departure_time) - epoch(arrival_time) AS dwell FROM local_times
)
SELECT * EXCLUDE (dwell), coalesce(nullif(dwell, 0), avg(dwell) FILTER (dwell > 0) OVER (), 0) AS stop_duration_seconds
FROM measured
