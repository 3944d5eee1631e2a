SELECT j.line_no AS journey_line, w.line_no AS wait_line, p.line_no AS speed_line, s.line_no AS service_line,
       route_id, borough, trip_type, day_period, j.report_month, j.number_of_customers, j.additional_travel_time,
       w.wait_assessment, p.average_speed, s.scheduled_number_of_buses, s.actual_number_of_buses, s.service_delivered
FROM (FROM bus_facts WHERE feed = 'journeys' AND route_id IS NOT NULL AND borough IS NOT NULL) j
LEFT JOIN (FROM bus_facts WHERE feed = 'waits') w USING (route_id, borough, trip_type, day_period)
LEFT JOIN (FROM bus_facts WHERE feed = 'speeds') p USING (route_id, borough, trip_type, day_period)
LEFT JOIN (FROM bus_facts WHERE feed = 'service') s USING (route_id, borough, trip_type, day_period)
