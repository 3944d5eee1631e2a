SELECT row_number() OVER (ORDER BY count(*) DESC, pulocationid)::INT AS place, pulocationid, pu_zone, pu_borough,
       count(*) AS trips
FROM ${fhv_timed_trips} WHERE pulocationid IS NOT NULL GROUP BY pulocationid, pu_zone, pu_borough QUALIFY place <= 10
