WITH entries AS (
    SELECT date_trunc('second', pickup_datetime) AS pickup_second, count(*) AS trips,
           coalesce(sum(base_passenger_fare::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS fares,
           avg(trip_miles) FILTER (shared_match_flag = 'Y' AND trip_miles > 0) AS shared_miles
    FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
), neighbours AS (
    SELECT *,
           last(shared_miles IGNORE NULLS) OVER so_far AS forward_filled,
           last(shared_miles IGNORE NULLS) OVER from_here AS back_filled,
           max(epoch(pickup_second)) FILTER (shared_miles IS NOT NULL) OVER so_far AS known_before,
           min(epoch(pickup_second)) FILTER (shared_miles IS NOT NULL) OVER from_here AS known_after
    FROM entries
    WINDOW so_far AS (ORDER BY pickup_second), from_here AS (ORDER BY pickup_second DESC)
)
SELECT pickup_second, trips, fares,
       (sum(fares) OVER so_far)::DECIMAL(18, 2) AS running_sum,
       max(fares) OVER so_far AS running_max,
       (fares - lag(fares) OVER so_far)::DECIMAL(18, 2) AS change_from_previous,
       if(count(*) OVER last_60 = 60, avg(fares::DOUBLE) OVER last_60, NULL) AS rolling_mean,
       if(count(*) OVER last_60 = 60, median(fares::DOUBLE) OVER last_60, NULL) AS rolling_median,
       shared_miles, forward_filled, back_filled,
       forward_filled + if(known_before < known_after,
           (back_filled - forward_filled) * (epoch(pickup_second) - known_before) / (known_after - known_before), 0
       ) AS interpolated
FROM neighbours
WINDOW so_far AS (ORDER BY pickup_second), last_60 AS (ORDER BY pickup_second ROWS 59 PRECEDING)
