WITH steps AS (
    SELECT line_no, least(floor((longitude + 180) / 360 * 2 ** 30), 2 ** 30 - 1)::BIGINT AS east,
           least(floor((latitude + 90) / 180 * 2 ** 30), 2 ** 30 - 1)::BIGINT AS north
    FROM bus_timepoints WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), codes AS (
    SELECT *, list_sum([(((east >> i) & 1) * 2 + ((north >> i) & 1)) << (2 * i) FOR i IN range(30)])::BIGINT AS code
    FROM steps
), hashes AS (
    SELECT *, array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[1 + ((code >> (55 - 5 * i)) & 31)] FOR i IN range(12)], '')
              AS geohash
    FROM codes
)
SELECT line_no, geohash, geohash[:6] AS cell, ((north >> 15) + 0.5) * 180 / 32768 - 90 AS cell_latitude,
       ((east >> 15) + 0.5) * 360 / 32768 - 180 AS cell_longitude, count(*) OVER (PARTITION BY cell) AS cell_stops
FROM hashes
