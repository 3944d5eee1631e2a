SELECT pulocationid, pickup_datetime, base_passenger_fare,
       CASE WHEN base_passenger_fare IS NOT NULL
            THEN (rank() OVER rising + count(*) OVER rising) / 2 / count(base_passenger_fare) OVER (PARTITION BY pulocationid)
       END AS pct_rank
FROM fhv_trips WHERE pulocationid IS NOT NULL
WINDOW rising AS (PARTITION BY pulocationid ORDER BY base_passenger_fare NULLS LAST)
