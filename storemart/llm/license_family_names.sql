-- Where the names of the four license families stand in each document, word for word.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN words[place + 1:place + 4] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN words[place + 1:place + 2] = ['apache', 'license'] THEN 'apache'
        WHEN words[place + 1:place + 2] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[place + 1:place + 2] = ['mit', 'license'] THEN 'mit' END AS label
    FROM (
        SELECT doc_id, words, unnest(list_filter(
            range(len(words)), lambda i: words[i + 1] IN ('gnu', 'apache', 'cc', 'mit'))) AS place
        FROM split)
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
