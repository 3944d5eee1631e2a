WITH extent AS (
    SELECT if(min(trip_time) = max(trip_time), 0.5, 0)::DOUBLE AS padding, min(trip_time) - padding AS low,
           max(trip_time) + padding - low AS span
    FROM fhv_trips
), placed AS (
    SELECT hvfhs_license_num, low, span, least(20, floor(20 * (trip_time - low) / span) + 1) AS place
    FROM fhv_trips, extent WHERE trip_time IS NOT NULL AND hvfhs_license_num IS NOT NULL
), bars AS (
    SELECT hvfhs_license_num, bin::INT AS bin, low + span * (bin - 1) / 20 AS lower_seconds,
           low + span * bin / 20 AS upper_seconds, count(*) FILTER (place <= bin) AS cumulative_trips
    FROM placed, range(1, 21) bins(bin) GROUP BY ALL
)
SELECT *, cumulative_trips / sum(cumulative_trips) OVER () AS normalised FROM bars
