WITH scores AS (
    SELECT station, count(*) / count(DISTINCT service_date) AS mean_daily_events FROM ${subway_stop_events}
    WHERE station IS NOT NULL AND service_date IS NOT NULL GROUP BY station
)
SELECT row_number() OVER (ORDER BY mean_daily_events DESC, station)::INT AS place, station, borough, label,
       mean_daily_events
FROM scores LEFT JOIN ${subway_station_labels} USING (station) QUALIFY place <= 10
