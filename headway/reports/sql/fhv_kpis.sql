WITH timed AS ${fhv_timed_trips}
SELECT count(*) AS trips, avg(fare_per_mile) AS mean_fare_per_mile, median(fare_per_mile) AS median_fare_per_mile,
       avg(trip_time / 60) AS mean_minutes, max(trip_time / 60) AS max_minutes, max(trip_miles) AS max_miles,
       max(total_fare_components) AS max_fare, 100 * count(*) FILTER (trip_category = 'Shared') / nullif(count(*), 0) AS shared_pct,
       count(DISTINCT pickup_datetime::DATE) AS active_days,
       (SELECT pu_borough FROM timed
        WHERE pu_borough IS NOT NULL AND fare_per_mile IS NOT NULL AND pulocationid NOT IN (264, 265)
        GROUP BY pu_borough ORDER BY avg(fare_per_mile) DESC, pu_borough LIMIT 1) AS dearest_borough
FROM timed
