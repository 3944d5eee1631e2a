WITH reached AS (
    SELECT hvfhs_license_num,
           CASE WHEN shared_request_flag IS DISTINCT FROM 'Y' THEN 1 WHEN shared_match_flag IS DISTINCT FROM 'Y' THEN 2
                WHEN tips > 0 THEN 4 ELSE 3 END AS last_stage
    FROM fhv_trips WHERE hvfhs_license_num IS NOT NULL
), counts AS (
    SELECT hvfhs_license_num, stage_no, stage, count(*) FILTER (last_stage >= stage_no) AS trips
    FROM reached, (VALUES (1, 'all'), (2, 'requested'), (3, 'matched'), (4, 'tipped')) stages(stage_no, stage) GROUP BY ALL
)
SELECT *, trips / first(trips) OVER funnel AS share_of_first,
       trips / nullif(lag(trips, 1, trips) OVER funnel, 0) AS share_of_previous
FROM counts WINDOW funnel AS (PARTITION BY hvfhs_license_num ORDER BY stage_no)
