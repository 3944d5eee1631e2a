SELECT trip_uid,
       unnest(['direction_id', 'num_updates', 'num_schedule_changes', 'num_schedule_rewrites', 'fare_per_trip',
               'trip_duration_hours']) AS column_name,
       unnest([direction_id, num_updates, num_schedule_changes, num_schedule_rewrites, fare_per_trip,
               trip_duration_hours]) AS x
FROM ${subway_trips_etl}
