SELECT route_id, count(*) AS located_stops, favg(latitude) AS latitude, favg(longitude) AS longitude,
       first(georeference ORDER BY line_no) FILTER (georeference IS NOT NULL) AS georeference
FROM bus_timepoints WHERE route_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY route_id
