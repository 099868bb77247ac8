WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts
), phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase
    FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(5) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        length(content) AS n_chars,
        coalesce(
            length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')), 0
        ) AS dup_line_chars,
        length(regexp_replace(content, '\P{L}', '', 'g')) AS n_letters,
        len(regexp_extract_all(content, '\p{Lu}')) AS n_capitals
    FROM parts LEFT JOIN repeated USING (doc_id)
), ledger AS (
    SELECT *,
        (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 30 * n_words)::BIGINT
        + 8 * (100 * dup_line_chars > 30 * n_chars)::BIGINT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 25 * n_words)::BIGINT
        + 32 * (100 * n_letters < 40 * word_chars)::BIGINT
        + 64 * (100 * n_capitals > 70 * n_letters)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures & 3 > 0 AS base_failed, failures = 0 AS kept, failures
FROM ledger
