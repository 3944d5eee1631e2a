WITH texts AS (
    SELECT 'subway_trips' AS table_name, column_name, value
    FROM subway_trips UNPIVOT (value FOR column_name IN (trip_uid, trip_id, route_id, vehicle_id, service_date))
    UNION ALL
    SELECT 'subway_stops', column_name, value
    FROM subway_stops UNPIVOT (value FOR column_name IN (trip_uid, stop_id, track, service_date))
)
SELECT table_name, column_name, sum(n)::BIGINT AS value_count, count(*) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM (SELECT *, count(*) AS n FROM texts GROUP BY ALL) GROUP BY ALL
