WITH ids AS (
    SELECT unnest(['ratecode_index', 'pulocationid', 'dolocationid', 'payment_type']) AS feature,
           unnest([ratecode_index, pulocationid, dolocationid, payment_type]) AS id
    FROM ${fare_model_table}
)
SELECT feature, max(id) AS max_value, count(DISTINCT id) AS distinct_values, max_value + 1 AS vocabulary_size,
       if(vocabulary_size > 100, 50, floor(vocabulary_size / 2))::BIGINT AS embedding_width,
       CASE WHEN vocabulary_size > 0 THEN distinct_values / vocabulary_size END AS coverage
FROM ids GROUP BY feature
