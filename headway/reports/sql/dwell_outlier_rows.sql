WITH fenced AS (
    SELECT *, quantile_cont(stop_duration_seconds, [0.25, 0.75]) OVER () AS q,
           CASE WHEN stop_duration_seconds < q[1] - 1.5 * (q[2] - q[1]) THEN 'low'
                WHEN stop_duration_seconds > q[2] + 1.5 * (q[2] - q[1]) THEN 'high' END AS side
    FROM ${subway_stop_events}
)
SELECT trip_uid, stop_id, arrival_time, departure_time, stop_duration_seconds, side,
       rank() OVER (ORDER BY stop_duration_seconds DESC) AS dwell_rank
FROM fenced WHERE side IS NOT NULL
