WITH usual AS (
    SELECT DISTINCT ON (stop_id) stop_id, track AS usual_track
    FROM subway_stops WHERE track IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC, 2
)
SELECT events.* EXCLUDE (station) REPLACE (coalesce(track, usual_track) AS track)
FROM ${subway_stop_events} events LEFT JOIN usual USING (stop_id)
