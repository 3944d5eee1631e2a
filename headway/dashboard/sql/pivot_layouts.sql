WITH trips AS (
    SELECT coalesce(borough, '<NULL>') AS area, coalesce(payment_type::VARCHAR, '<NULL>') AS payment, tip_amount, ehail_fee
    FROM green_trips LEFT JOIN taxi_zones ON locationid = pulocationid
), figures AS (
    SELECT area, payment, unnest(['trips', 'mean_tip', 'mean_ehail_fee']) AS metric,
           unnest([count(*), avg(tip_amount), avg(ehail_fee)]) AS figure
    FROM trips GROUP BY GROUPING SETS ((area, payment), (area))
), cells(layout, row_label, column_label, cell_value) AS (
    SELECT 'no_columns', area, metric, figure FROM figures WHERE payment IS NULL
    UNION ALL SELECT 'metrics_on_columns', area, metric || ', ' || payment, figure FROM figures WHERE payment IS NOT NULL
    UNION ALL SELECT 'metrics_on_rows', metric || ', ' || area, payment, figure FROM figures WHERE payment IS NOT NULL
)
SELECT layout, row_label, column_label, cell_value
FROM (SELECT DISTINCT layout, row_label FROM cells WHERE cell_value IS NOT NULL)
JOIN (SELECT DISTINCT layout, column_label FROM cells WHERE cell_value IS NOT NULL) USING (layout)
LEFT JOIN cells USING (layout, row_label, column_label)
