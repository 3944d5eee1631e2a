SELECT pickup_hour, count(*) FILTER (day = 1) AS monday, count(*) FILTER (day = 2) AS tuesday,
       count(*) FILTER (day = 3) AS wednesday, count(*) FILTER (day = 4) AS thursday,
       count(*) FILTER (day = 5) AS friday, count(*) FILTER (day = 6) AS saturday, count(*) FILTER (day = 7) AS sunday,
       count(*) FILTER (trip_category = 'Shared') AS shared, count(*) FILTER (trip_category = 'Solo') AS solo
FROM (SELECT *, isodow(pickup_datetime) AS day FROM ${fhv_timed_trips}) GROUP BY pickup_hour
