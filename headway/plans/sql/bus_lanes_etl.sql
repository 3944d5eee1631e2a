WITH schedules AS (
    SELECT segment_id, lane_hours, string_agg(start_time || '-' || end_time, '/' ORDER BY window_no) AS hours_24
    FROM ${bus_lane_windows} GROUP BY ALL
)
SELECT DISTINCT bus_lanes.* EXCLUDE (sbs_route2, sbs_route3) REPLACE (
    replace(lower(lane_days), '7 days/week', 'all days') AS lane_days,
    CASE WHEN lane_width IN ('Double', 'Contra Flow', 'Contra flow') THEN 'Dual'
         WHEN lane_width = 'Left-Turn Bay' THEN 'Left-Turn' ELSE coalesce(lane_width, 'Single') END AS lane_width,
    coalesce(lane_color, 'Red') AS lane_color,
    coalesce(sbs_route1, 'Unknown') AS sbs_route1,
    coalesce(lane_type2, lane_type1) AS lane_type2
), hours_24
FROM bus_lanes JOIN schedules USING (segment_id, lane_hours)
WHERE coalesce(lane_type1, lane_type2) || trafdir || rw_type || lane_days || last_updat IS NOT NULL
