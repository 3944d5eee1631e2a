SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY filter_value NULLS FIRST)::INT AS place, filter_value
FROM (SELECT DISTINCT column_name, filter_value
      FROM subway_stops UNPIVOT INCLUDE NULLS (filter_value FOR column_name IN (stop_id, track, service_date)))
QUALIFY place <= 1000
