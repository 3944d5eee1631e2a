WITH filled AS (
    SELECT 'yellow_trips' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM yellow_trips
    UNION ALL BY NAME SELECT 'green_trips' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM green_trips
    UNION ALL BY NAME SELECT 'fhv_trips' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM fhv_trips
    UNION ALL BY NAME SELECT 'subway_trips' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM subway_trips
    UNION ALL BY NAME SELECT 'subway_stops' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM subway_stops
)
SELECT table_name, column_name, total - present AS missing_count,
       (round_even(10000 * missing_count / total, 0)::BIGINT * 0.01)::DECIMAL(5, 2) AS missing_pct
FROM filled UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, total)))) WHERE present < total
