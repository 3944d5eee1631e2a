WITH merged AS ${bus_facts_merge}, usual AS (
    SELECT route_id, borough, trip_type, favg(wait_assessment) AS wait, favg(average_speed) AS speed,
           median(scheduled_number_of_buses) AS scheduled, median(actual_number_of_buses) AS actual,
           median(service_delivered) AS delivered
    FROM merged WHERE trip_type IS NOT NULL GROUP BY GROUPING SETS ((route_id, borough, trip_type), ())
)
SELECT merged.* REPLACE (
    coalesce(wait_assessment, own.wait, overall.wait) AS wait_assessment,
    coalesce(average_speed, own.speed, overall.speed) AS average_speed,
    coalesce(scheduled_number_of_buses, own.scheduled, overall.scheduled) AS scheduled_number_of_buses,
    coalesce(actual_number_of_buses, own.actual, overall.actual) AS actual_number_of_buses,
    coalesce(service_delivered, own.delivered, overall.delivered) AS service_delivered
), (scheduled_number_of_buses IS NULL)::INT AS missing_service_info
FROM merged LEFT JOIN usual own USING (route_id, borough, trip_type) JOIN usual overall ON overall.route_id IS NULL
