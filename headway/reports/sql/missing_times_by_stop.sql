SELECT stop_id, count(*) - count(arrival_time + departure_time) AS missing_either,
       count(*) - count(coalesce(arrival_time, departure_time)) AS missing_both, count(*) AS stop_events
FROM subway_stops WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING missing_either > 0
