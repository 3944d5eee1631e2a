WITH events AS (SELECT unnest([hour(arrival_time), -1])::INT AS arrival_hour, * FROM ${subway_stop_events})
SELECT arrival_hour, count(*) AS stop_events, avg(stop_duration_seconds) AS mean_dwell_seconds
FROM events WHERE arrival_hour IS NOT NULL GROUP BY arrival_hour
