WITH docs AS ($document_words),
starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS start FROM docs),
repeated AS (SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM docs
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words
FROM lined LEFT JOIN covered USING (doc_id)
