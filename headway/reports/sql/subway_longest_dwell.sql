WITH scores AS (
    SELECT station, count(*) AS stop_events, favg(stop_duration_seconds) AS mean_dwell_seconds
    FROM ${subway_stop_events} WHERE station IS NOT NULL GROUP BY station
)
SELECT row_number() OVER (ORDER BY mean_dwell_seconds DESC, station)::INT AS place, station, borough, label,
       stop_events, mean_dwell_seconds
FROM scores LEFT JOIN ${subway_station_labels} USING (station) QUALIFY place <= 10
