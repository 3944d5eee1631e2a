WITH days AS (
    SELECT borough, service_date, count(DISTINCT trip_uid) AS runs FROM ${subway_stop_events}
    WHERE borough IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
)
SELECT borough, count(*) AS active_days, avg(runs) AS mean_daily_runs,
       coalesce(avg(runs) FILTER (isodow(service_date) <= 5), 0) AS weekday_mean,
       coalesce(avg(runs) FILTER (isodow(service_date) > 5), 0) AS weekend_mean
FROM days GROUP BY borough
