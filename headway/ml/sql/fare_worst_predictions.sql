SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, actual, predicted, error
FROM ${route_median_scores}
QUALIFY abs(error)::DOUBLE >= quantile_cont(abs(error)::DOUBLE, 0.95) OVER ()
