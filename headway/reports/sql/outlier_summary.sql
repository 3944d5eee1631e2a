WITH numbers AS (
    SELECT 'trips' AS table_name, column_name, x FROM ${subway_run_measures}
    UNION ALL SELECT 'stops', 'stop_duration_seconds', stop_duration_seconds FROM ${subway_stop_events}
), quartiles AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM numbers GROUP BY ALL
)
SELECT table_name, column_name, count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       (round_even(10000 * outlier_count / count(*), 0)::BIGINT * 0.01)::DECIMAL(5, 2) AS outlier_pct,
       min(x) AS min_value, max(x) AS max_value
FROM numbers JOIN quartiles USING (column_name) GROUP BY table_name, column_name HAVING outlier_count > 0
