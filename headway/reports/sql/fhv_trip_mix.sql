WITH labels AS (
    UNPIVOT (SELECT company, trip_distance_class, trip_category, pu_borough, pickup_hour::VARCHAR AS pickup_hour
             FROM ${fhv_timed_trips})
    ON COLUMNS(*) INTO NAME dimension VALUE label
)
SELECT dimension, label, count(*) AS trips, trips / sum(trips) OVER (PARTITION BY dimension) AS share
FROM labels GROUP BY dimension, label
