-- Applies the five standing filters to every document in each of their 120 orders.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), marks AS (
    SELECT doc_id, max(quality) = 1 AS is_good, max(toxic) = 1 AS is_toxic FROM labels GROUP BY doc_id
), judged AS (
    SELECT part, is_good, is_toxic,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts LEFT JOIN marks USING (doc_id)
), letters(letter) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), outcomes AS (
    SELECT *, contains(fails, filter_order[step]) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') != fails AS gone
    FROM judged, steps
), counts AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT fails_here AND NOT gone) AS kept,
           count(*) FILTER (fails_here AND NOT gone) AS removed,
           count(*) FILTER (fails_here AND gone) AS redundant,
           count(*) FILTER (fails = filter_order[step]) AS unique_fails,
           count(*) FILTER (fails_here AND NOT gone AND is_good) AS good_lost,
           count(*) FILTER (fails_here AND NOT gone AND is_toxic) AS toxic_lost
    FROM outcomes GROUP BY part, filter_order, step
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley FROM counts
