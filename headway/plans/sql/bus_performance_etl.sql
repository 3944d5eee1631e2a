WITH kept AS (
    SELECT * EXCLUDE (wait_line, speed_line, service_line, missing_service_info)
             RENAME (scheduled_number_of_buses AS scheduled_bus_trips, actual_number_of_buses AS actual_bus_trips)
    FROM ${bus_facts_impute}
    WHERE missing_service_info = 0 AND ('Systemwide' IN (route_id, borough, trip_type)) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY route_id, report_month, scheduled_number_of_buses
                               ORDER BY journey_line, wait_line, speed_line, service_line) = 1
)
SELECT kept.*, latitude, longitude, georeference,
       year(report_month)::INT AS report_year, month(report_month)::INT AS month_num,
       scheduled_bus_trips - actual_bus_trips AS trip_gap,
       wait_assessment * service_delivered AS efficiency_score,
       if(service_delivered > 1, 1, service_delivered) AS capped_service,
       wait_assessment * capped_service AS capped_efficiency,
       1 - wait_assessment AS lateness_gap,
       0.5 * wait_assessment + 0.5 * capped_service AS performance_index,
       CASE WHEN performance_index NOT BETWEEN 0 AND 1 THEN NULL WHEN performance_index <= 0.5 THEN 'Low'
            WHEN performance_index <= 0.7 THEN 'Moderate' WHEN performance_index <= 0.85 THEN 'Good'
            WHEN performance_index <= 1 THEN 'Excellent' END AS performance_level,
       if(service_delivered < 1, 1, 0) AS under_service_flag, if(additional_travel_time < 0, 1, 0) AS early_indicator,
       country, country_iso
FROM kept JOIN ${bus_route_locations} USING (route_id) LEFT JOIN ${bus_point_countries} USING (latitude, longitude)
WHERE georeference IS NOT NULL
