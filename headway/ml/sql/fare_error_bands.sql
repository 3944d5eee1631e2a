WITH bands(band_no, band, low, high) AS (
    VALUES (1, '0-5', -1, 5), (2, '5-10', 5, 10), (3, '10-20', 10, 20), (4, '20-30', 20, 30), (5, '30-50', 30, 50),
           (6, '50-100', 50, 100), (7, '100+', 100, NULL)
), counts AS (
    SELECT band_no, band, count(error) AS trips
    FROM bands LEFT JOIN ${route_median_scores}
      ON 100 * abs(error) > low * actual AND (high IS NULL OR 100 * abs(error) <= high * actual)
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER () AS share, sum(trips) OVER (ORDER BY band_no) / sum(trips) OVER () AS cumulative_share
FROM counts
