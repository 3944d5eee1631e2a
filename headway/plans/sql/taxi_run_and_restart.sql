WITH fleets AS (
    SELECT fleet, count(*) AS cleaned, count(*) FILTER (is_kept) AS kept FROM ${taxi_featured_trips} GROUP BY fleet
)
SELECT fleet AS branch, unnest(['clean', 'features', 'final', 'load']) AS stage,
       unnest([cleaned, cleaned, kept, kept]) AS row_count
FROM fleets
UNION ALL SELECT 'ml', fleet, kept FROM fleets
UNION ALL SELECT 'fhvhv', unnest(['clean', 'load']), count(*) FROM ${fhv_etl}
UNION ALL SELECT 'ml', 'fhvhv', count(*) FROM ${fhv_model_features}
