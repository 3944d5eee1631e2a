SELECT trip_uid, count(*) AS stop_events, (epoch(max(departure_time)) - epoch(min(arrival_time)))::BIGINT AS seconds
FROM ${subway_stop_events} GROUP BY trip_uid
