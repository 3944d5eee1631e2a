WITH measured AS (
    SELECT boro, shape_leng AS feet, min(feet) OVER () AS low, max(feet) OVER () - low AS span
    FROM bus_lanes WHERE feet IS NOT NULL
), counts AS (
    SELECT boro, bin::INT AS bin, low + span * (bin - 1) / 30 AS lower_feet, low + span * bin / 30 AS upper_feet,
           count(*) FILTER (least(30, floor(30 * (feet - low) / span) + 1) = bin) AS lanes
    FROM measured, range(1, 31) bins(bin) GROUP BY ALL
)
SELECT *, sum(lanes) OVER (PARTITION BY boro ORDER BY bin)::BIGINT AS cumulative_lanes, lanes / sum(lanes) OVER () AS share
FROM counts
