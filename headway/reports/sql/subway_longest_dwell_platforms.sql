SELECT row_number() OVER (ORDER BY favg(stop_duration_seconds) DESC, stop_id)::INT AS place, stop_id,
       count(*) AS stop_events, favg(stop_duration_seconds) AS mean_dwell_seconds, borough
FROM ${subway_stop_events} WHERE stop_id IS NOT NULL GROUP BY stop_id, borough QUALIFY place <= 10
