WITH measures AS ${subway_run_measures}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pairs,
       CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1 THEN corr(a.x, b.x) END
           AS correlation
FROM measures a JOIN measures b USING (trip_uid) GROUP BY ALL
