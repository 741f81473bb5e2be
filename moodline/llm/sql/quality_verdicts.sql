WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER next || ' ' || lead(word, 2) OVER next AS triple
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS n_letterless,
           coalesce(length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')), 0) AS dup_line_chars
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND 5 * n_letterless <= n_words
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 10 * n_capitals <= 3 * word_chars
           AND 10 * dup_line_chars <= 3 * word_chars AS kept
FROM counts
