SELECT regexp_replace(stop_id, '[NS]$', '') AS station, min(borough) AS borough,
       station || ' (' || min(borough) || ')' AS label
FROM subway_stations GROUP BY station
