WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, list_filter([{'word': i - 1, 'label': CASE
        WHEN words[i] = 'mit' AND words[i + 1] = 'license' THEN 'mit'
        WHEN words[i] = 'apache' AND words[i + 1] = 'license' THEN 'apache'
        WHEN words[i] = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license' THEN 'gpl' END
    } FOR i IN generate_series(1, len(words))], lambda place: place.label IS NOT NULL) AS places
    FROM split
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].word AS first_word, places[-1].word AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN places])), ','), '') AS base_labels
FROM found
