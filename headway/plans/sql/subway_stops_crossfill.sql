WITH events AS (
    SELECT * EXCLUDE (station, stop_duration_seconds) REPLACE (
        coalesce(arrival_time, departure_time) AS arrival_time,
        coalesce(departure_time, arrival_time) AS departure_time,
        coalesce(marked_past, last_observed) AS marked_past
    ), coalesce(epoch(departure_time) - epoch(arrival_time), 0) AS dwell
    FROM ${subway_stop_events} WHERE coalesce(arrival_time, departure_time) IS NOT NULL
), usual AS (
    SELECT DISTINCT ON (stop_id) stop_id, track AS usual_track
    FROM events WHERE track IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, 2
)
SELECT events.* EXCLUDE (dwell) REPLACE (coalesce(track, usual_track) AS track),
       if(dwell = 0, avg(dwell) FILTER (dwell > 0) OVER (), dwell) AS stop_duration_seconds
FROM events LEFT JOIN usual USING (stop_id)
