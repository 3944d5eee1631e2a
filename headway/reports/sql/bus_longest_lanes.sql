SELECT row_number() OVER (ORDER BY shape_leng DESC, segment_id, street NULLS FIRST, boro NULLS FIRST)::INT AS place, *
FROM (SELECT DISTINCT segment_id, street, boro, shape_leng FROM bus_lanes WHERE shape_leng IS NOT NULL)
QUALIFY place <= 5
