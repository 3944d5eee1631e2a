WITH escaped AS (
    SELECT segment_id, shape_leng,
           [if(regexp_matches(text, '^(""|\s*)[-@+|=%]') AND NOT regexp_full_match(text, '-[0-9.]+'),
               '''' || replace(text, '|', '\|'), nullif(text, ''))
            FOR text IN [street, facility, lane_hours]] AS texts
    FROM bus_lanes
)
SELECT segment_id, texts[1] AS street, texts[2] AS facility, texts[3] AS lane_hours, shape_leng FROM escaped
