WITH counts(table_name, total_rows, distinct_rows) AS (
    SELECT 'yellow_trips', count(*), count(DISTINCT yellow_trips) FROM yellow_trips
    UNION ALL SELECT 'green_trips', count(*), count(DISTINCT green_trips) FROM green_trips
    UNION ALL SELECT 'fhv_trips', count(*), count(DISTINCT fhv_trips) FROM fhv_trips
    UNION ALL SELECT 'subway_trips', count(*), count(DISTINCT subway_trips) FROM subway_trips
    UNION ALL SELECT 'subway_stops', count(*), count(DISTINCT subway_stops) FROM subway_stops
    UNION ALL SELECT 'bus_lanes', count(*), count(DISTINCT bus_lanes) FROM bus_lanes
)
SELECT table_name, total_rows, total_rows - distinct_rows AS duplicate_rows,
       if(total_rows = 0, 0, 100 * duplicate_rows / total_rows) AS duplicate_pct
FROM counts
