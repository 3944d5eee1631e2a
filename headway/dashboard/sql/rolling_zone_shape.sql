WITH frames AS (
    SELECT *, list(revenue::DOUBLE) OVER week AS around, CASE WHEN len(around) = 7 THEN 1 END AS if_full,
           skewness(revenue) OVER week AS skew, kurtosis(revenue) OVER week AS kurt,
           covar_samp(revenue, trips) OVER week AS cov, nullif(corr(revenue, trips) OVER week, 'NaN') AS corr
    FROM ${yellow_zone_days}
    WINDOW week AS (PARTITION BY pulocationid ORDER BY pickup_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
SELECT pulocationid, pickup_date, trips, revenue,
       if_full * list_sum([around[i] * (4 - abs(4 - i)) FOR i IN range(1, 8)]) / 16 AS peaked_mean,
       if_full * skew AS rolling_skew, if_full * kurt AS rolling_kurt, if_full * cov AS rolling_cov,
       if_full * corr AS rolling_corr
FROM frames
