WITH sample AS (
    SELECT ln(1 + total_amount) AS x FROM ${taxi_raw_trips} WHERE total_amount > 0
), extent AS (
    SELECT min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h FROM sample HAVING low < high
)
SELECT (step + 1)::INT AS point_no, low + (high - low) * step / 199 AS log_total,
       avg(exp(-pow((low + (high - low) * step / 199 - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM extent, range(200) steps(step), sample GROUP BY ALL
