WITH times AS (
    SELECT make_timestamp((arrival_time - 5 * 3600) * 1000000) AS t FROM subway_stops WHERE arrival_time IS NOT NULL
), buckets AS (
    SELECT time_bucket(INTERVAL 30 SECOND, t) AS "30s", time_bucket(INTERVAL 5 MINUTE, t) AS "5m",
           time_bucket(INTERVAL 15 MINUTE, t) AS "15m", date_trunc('hour', t) AS "1h",
           time_bucket(INTERVAL 6 HOUR, t) AS "6h", date_trunc('day', t)::TIMESTAMP AS day,
           date_trunc('week', t)::TIMESTAMP AS week, day - to_days(dayofweek(t)) AS week_from_sunday,
           week_from_sunday + INTERVAL 6 DAY AS week_to_saturday, date_trunc('month', t)::TIMESTAMP AS month,
           date_trunc('quarter', t)::TIMESTAMP AS quarter, date_trunc('year', t)::TIMESTAMP AS year
    FROM times
)
SELECT grain, bucket, count(*) AS stop_events FROM buckets UNPIVOT (bucket FOR grain IN (COLUMNS(*))) GROUP BY ALL
