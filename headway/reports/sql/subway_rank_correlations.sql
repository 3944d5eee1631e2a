-- Compares every two runs, so it suits only small tables.
WITH runs AS MATERIALIZED (
    SELECT trip_uid, direction_id::DOUBLE AS direction_id, num_updates::DOUBLE AS num_updates,
           num_schedule_changes::DOUBLE AS num_schedule_changes,
           num_schedule_rewrites::DOUBLE AS num_schedule_rewrites, fare_per_trip, trip_duration_hours
    FROM ${subway_trips_etl}
), cells AS (
    FROM runs UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE trip_uid)))
), ranked AS MATERIALIZED (
    SELECT x.name AS column_a, y.name AS column_b, x.value AS a, y.value AS b,
           rank() OVER by_a + count(*) OVER by_a AS rank_a, rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM cells x JOIN cells y USING (trip_uid)
    WHERE x.value IS NOT NULL AND y.value IS NOT NULL
    WINDOW by_a AS (PARTITION BY x.name, y.name ORDER BY x.value), by_b AS (PARTITION BY x.name, y.name ORDER BY y.value)
), by_ranks AS (
    SELECT column_a, column_b, count(*) AS pairs,
           if(min(a) < max(a) AND min(b) < max(b), corr(rank_a, rank_b), NULL) AS spearman
    FROM ranked GROUP BY column_a, column_b
), by_couples AS (
    SELECT column_a, column_b,
           sum(sign(x.a - y.a) * sign(x.b - y.b))
               / nullif(sqrt(count_if(x.a != y.a)::DOUBLE * count_if(x.b != y.b)), 0) AS kendall
    FROM ranked x JOIN ranked y USING (column_a, column_b) GROUP BY column_a, column_b
), matrix AS (
    FROM (SELECT DISTINCT name AS column_a FROM cells), (SELECT DISTINCT name AS column_b FROM cells)
)
SELECT column_a, column_b, coalesce(pairs, 0) AS pairs, spearman, kendall
FROM matrix LEFT JOIN by_ranks USING (column_a, column_b) LEFT JOIN by_couples USING (column_a, column_b)
