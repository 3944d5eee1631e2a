WITH days AS (
    SELECT pulocationid, pickup_datetime::DATE AS pickup_date, count(*) AS trips, avg(trip_miles) AS miles
    FROM fhv_trips WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL AND trip_miles > 0 GROUP BY ALL
), calendar AS (
    SELECT pulocationid AS zone, unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY zone
)
SELECT zone AS pulocationid, day AS pickup_date, if(a.pickup_date = day, a.trips, 0) AS trips,
       if(a.pickup_date = day, a.miles, NULL) AS mean_miles, coalesce(mean_miles, 0) AS zero_filled,
       a.miles AS forward_filled, b.miles AS back_filled,
       coalesce(mean_miles, a.miles + (b.miles - a.miles) * (day - a.pickup_date) / (b.pickup_date - a.pickup_date))
           AS interpolated
FROM calendar
ASOF JOIN days a ON a.pulocationid = zone AND a.pickup_date <= day
ASOF JOIN days b ON b.pulocationid = zone AND b.pickup_date >= day
