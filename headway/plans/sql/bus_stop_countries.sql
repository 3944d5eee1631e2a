SELECT line_no, route_id, latitude, longitude, country, country_iso
FROM bus_timepoints LEFT JOIN ${bus_point_countries} USING (latitude, longitude)
