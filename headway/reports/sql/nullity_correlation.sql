WITH gaps AS (
    FROM (SELECT row_number() OVER () AS trip, (COLUMNS(*) IS NULL)::INT FROM yellow_trips)
    UNPIVOT (missing FOR name IN (COLUMNS(* EXCLUDE (trip))))
)
SELECT a.name AS column_a, b.name AS column_b, sum(a.missing * b.missing)::BIGINT AS both_missing,
       corr(a.missing, b.missing) AS correlation
FROM gaps a JOIN gaps b ON a.trip = b.trip AND a.name < b.name GROUP BY ALL HAVING isfinite(correlation)
