WITH texts AS (
    SELECT DISTINCT segment_id, lane_hours,
           regexp_replace(replace(lower(lane_hours), ' ', ''), '^24(hours|hour|hrs)$', '0-24') AS compact
    FROM bus_lanes
), pieces AS (
    SELECT segment_id, lane_hours, place,
           [CASE WHEN side = '12am' THEN 0 WHEN side = '12pm' THEN 12
                 ELSE try_cast(rtrim(side, 'apm') AS INT) + if(side LIKE '%pm', 12, 0) END
            FOR side IN split(piece, '-')] AS hours
    FROM texts, unnest(split(compact, '/')) WITH ORDINALITY parts(piece, place)
    WHERE regexp_full_match(piece, '\d\d?([ap]m)?-\d\d?([ap]m)?')
)
SELECT segment_id, lane_hours, row_number() OVER (PARTITION BY segment_id, lane_hours ORDER BY place)::INT AS window_no,
       printf('%02d:00', hours[1]) AS start_time, printf('%02d:00', hours[2]) AS end_time
FROM pieces
