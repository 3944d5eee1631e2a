SELECT service_date, count(DISTINCT trip_uid) AS runs, count(*) AS stop_events, avg(runs) OVER () AS mean_daily_runs
FROM ${subway_stop_events} WHERE service_date IS NOT NULL GROUP BY service_date
