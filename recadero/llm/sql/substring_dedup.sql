-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[n:n + 49], ' ') FOR n IN range(1, len(words) - 48)]) AS seq
    FROM document_words),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY seq)),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place, true AS goes FROM repeated),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM document_words)
SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN places USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
