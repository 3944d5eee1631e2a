SELECT row_number() OVER (ORDER BY seconds DESC, trip_uid)::INT AS place, trip_uid, trip_id, route_id,
       seconds / 3600 AS trip_duration_hours, stop_events
FROM subway_trips JOIN ${subway_run_spans} USING (trip_uid) WHERE seconds > 86400 QUALIFY place <= 5
