SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, avg(count(*)) OVER () AS mean_daily_trips
FROM ${fhv_timed_trips} GROUP BY pickup_date
