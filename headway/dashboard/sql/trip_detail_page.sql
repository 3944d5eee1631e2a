SELECT row_number() OVER (ORDER BY total_amount DESC, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance)::INT
           AS place,
       total_amount, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance
FROM yellow_trips WHERE payment_type = 1 QUALIFY place BETWEEN 101 AND 150
