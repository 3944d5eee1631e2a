WITH labelled AS (
    SELECT unnest(['boro', 'lane_type1', 'year1']) AS dimension,
           unnest([boro, coalesce(lane_type1, 'Unknown'), year1::VARCHAR]) AS label, segment_id, shape_leng
    FROM bus_lanes
)
SELECT dimension, label, count(*) AS lanes, count(shape_leng) AS measured_lanes, sum(shape_leng) AS total_feet,
       avg(shape_leng) AS mean_feet, max(shape_leng) AS longest_feet,
       first(segment_id ORDER BY shape_leng DESC, segment_id) FILTER (shape_leng IS NOT NULL) AS longest_segment_id
FROM labelled WHERE label IS NOT NULL GROUP BY ALL
