WITH durations AS (
    SELECT seconds FROM subway_trips JOIN ${subway_run_spans} USING (trip_uid) WHERE seconds IS NOT NULL
), extent AS (
    SELECT if(min(seconds) = max(seconds), 1800, 0) AS padding, min(seconds) - padding AS low,
           max(seconds) + padding - low AS span
    FROM durations HAVING count(*) > 0
), counts AS (
    SELECT least(50, 50 * (seconds - low) // span + 1) AS bin, count(*) AS found FROM durations, extent GROUP BY bin
)
SELECT bin::INT AS bin, (low + span * (bin - 1) / 50) / 3600 AS lower_hours, (low + span * bin / 50) / 3600 AS upper_hours,
       coalesce(found, 0) AS runs, sum(runs) OVER (ORDER BY bin)::BIGINT AS cumulative_runs,
       runs / sum(runs) OVER () AS share
FROM extent, range(1, 51) bins(bin) LEFT JOIN counts USING (bin)
