WITH readable AS (
    SELECT line_no, [try_cast(trim(part, ' km') AS DOUBLE) FOR part IN split(geodetic, ',')] AS numbers,
           if(geodetic LIKE '%km%', 1, 1000) AS units_per_km
    FROM bus_timepoints
    WHERE regexp_full_match(geodetic, ' *[+-]?\d+(\.\d+)? *, *[+-]?\d+(\.\d+)? *(, *[+-]?\d+(\.\d+)? *k?m *)?')
)
SELECT stops.line_no, numbers[1] AS survey_latitude, numbers[2] AS survey_longitude,
       coalesce(numbers[3], 0) / units_per_km AS altitude_km
FROM bus_timepoints stops
LEFT JOIN readable ON readable.line_no = stops.line_no AND abs(numbers[1]) <= 90 AND abs(numbers[2]) <= 180
