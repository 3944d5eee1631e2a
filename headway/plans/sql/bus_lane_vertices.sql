WITH texts AS (
    SELECT DISTINCT segment_id, the_geom, regexp_replace(upper(the_geom), '^\s+|\s*([(),])\s*', '\1', 'g') AS tight
    FROM bus_lanes
), shapes AS (
    SELECT segment_id, regexp_extract_all(tight, '\(([^()]*)\)', 1) AS lines FROM texts
    WHERE regexp_full_match(
        regexp_replace(tight, '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?\s+[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?', 'v', 'g'),
        'LINESTRING\(v(,v)*\)|MULTILINESTRING\(\(v(,v)*\)(,\(v(,v)*\))*\)')
)
SELECT segment_id, line_index::INT AS line_index, vertex_index::INT AS vertex_index,
       regexp_split_to_array(vertex, '\s+')[1]::DOUBLE AS longitude,
       regexp_split_to_array(vertex, '\s+')[2]::DOUBLE AS latitude
FROM shapes, unnest(lines) WITH ORDINALITY parts(line, line_index),
     unnest(split(line, ',')) WITH ORDINALITY corners(vertex, vertex_index)
