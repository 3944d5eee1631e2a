SELECT * EXCLUDE (raw, is_kept) REPLACE (abs(extra) AS extra) FROM ${taxi_featured_trips} WHERE is_kept
