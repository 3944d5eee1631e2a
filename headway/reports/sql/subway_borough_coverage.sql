WITH events AS (FROM ${subway_stop_events} WHERE borough IS NOT NULL), counts AS (
    SELECT borough, count(DISTINCT trip_uid) AS runs, count(DISTINCT stop_id) AS platforms,
           count(DISTINCT station) AS stations
    FROM events GROUP BY ROLLUP (borough)
)
SELECT if(borough IS NULL, 'distinct', 'borough') AS scope, * FROM counts
UNION ALL
SELECT 'sum', NULL, sum(runs)::BIGINT, sum(platforms)::BIGINT, sum(stations)::BIGINT FROM counts WHERE borough IS NOT NULL
