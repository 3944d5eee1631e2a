-- The tail probability is integrated by Simpson's rule, where the Spark code sums a series.
WITH days AS (
    SELECT pulocationid, pickup_datetime::DATE AS day, count(*) AS trips,
           avg((epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6) AS wait
    FROM fhv_trips WHERE pulocationid IS NOT NULL AND pickup_datetime > request_datetime GROUP BY ALL
), control AS (
    SELECT pulocationid AS control_id, day, wait AS control_wait FROM days
    WHERE pulocationid = (SELECT pulocationid FROM days GROUP BY 1 ORDER BY sum(trips) DESC, 1 LIMIT 1)
), tests AS (
    SELECT pulocationid, control_id, count(*) AS paired_days,
           100 * (sum(wait) - sum(control_wait)) / sum(control_wait) AS lift_pct,
           avg(wait - control_wait) / (nullif(stddev_samp(wait - control_wait), 0) / sqrt(count(*))) AS t_value
    FROM days JOIN control USING (day) WHERE pulocationid <> control_id GROUP BY ALL
), nodes AS (
    SELECT i / 4000 AS x, CASE WHEN i IN (0, 4000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS weight FROM range(4001) r(i)
), tails AS (
    SELECT *, pi() / 2 - atan(abs(t_value) / sqrt(paired_days - 1)) AS tail FROM tests
)
SELECT tails.* EXCLUDE (tail),
       CASE WHEN t_value IS NOT NULL THEN greatest(
           sum(weight * tail * pow(sin(x * tail), paired_days - 2))
               / sum(weight * pi() / 2 * pow(sin(x * pi() / 2), paired_days - 2)), 1e-9) END AS p_value
FROM tails, nodes GROUP BY pulocationid, control_id, paired_days, lift_pct, t_value
