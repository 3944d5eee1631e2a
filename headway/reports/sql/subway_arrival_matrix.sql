SELECT arrival_hour, count(*) FILTER (day = 1) AS monday, count(*) FILTER (day = 2) AS tuesday,
       count(*) FILTER (day = 3) AS wednesday, count(*) FILTER (day = 4) AS thursday,
       count(*) FILTER (day = 5) AS friday, count(*) FILTER (day = 6) AS saturday, count(*) FILTER (day = 7) AS sunday
FROM (SELECT hour(arrival_time)::INT AS arrival_hour, isodow(arrival_time) AS day FROM ${subway_stop_events})
WHERE arrival_hour IS NOT NULL GROUP BY arrival_hour
