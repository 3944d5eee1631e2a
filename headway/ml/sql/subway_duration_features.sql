SELECT trip_uid,
       if(route_id IS NULL, -1, dense_rank() OVER (ORDER BY route_id NULLS LAST) - 1)::INT AS route_code, direction_id,
       if(vehicle_id IS NULL, -1, dense_rank() OVER (ORDER BY vehicle_id NULLS LAST) - 1)::INT AS vehicle_code,
       hour(start_time)::INT AS start_hour, isodow(start_time)::INT - 1 AS start_weekday,
       if(start_weekday >= 5, 1, 0) AS is_weekend, num_updates, num_schedule_changes, num_schedule_rewrites,
       fare_per_trip, trip_duration_hours
FROM ${subway_trips_etl}
