WITH routes AS (
    SELECT route_id, min(average_speed) AS slowest, sum(scheduled_number_of_buses - actual_number_of_buses) AS shortfall,
           CASE WHEN count(service_delivered) > 0 THEN count(*) FILTER (service_delivered > 1) END AS surplus
    FROM bus_facts WHERE route_id <> 'Systemwide' GROUP BY route_id
)
SELECT route_id, 'slow_route' AS alert, slowest AS metric_value, coalesce(slowest, 0) < 8 AS triggered FROM routes
UNION ALL SELECT route_id, 'service_shortfall', shortfall, coalesce(shortfall, 0) >= 500 FROM routes
UNION ALL SELECT route_id, 'over_delivery', surplus, coalesce(surplus, 0) <> 0 FROM routes
