WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len([line FOR line IN lines IF line LIKE '%...' OR line LIKE '%…']) AS n_ellipsis_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) AS n_bullet_lines
    FROM parts LEFT JOIN repeated USING (doc_id)
),
judged AS (
    SELECT
        *,
        n_words < 50 AS too_short,
        100 * n_repeat_words > 50 * n_words AS repeated_phrases,
        n_words > 100000 AS too_long,
        word_chars NOT BETWEEN 3 * n_words AND 12 * n_words AS odd_word_length,
        100 * n_symbols > 10 * n_words AS many_symbols,
        100 * n_dup_lines > 30 * n_lines AS repeated_lines,
        100 * n_letters < 70 * word_chars AS few_letters,
        100 * n_capitals > 50 * n_letters AS mostly_capitals,
        100 * n_ellipsis_lines > 30 * n_lines AS trailing_ellipses,
        100 * n_bullet_lines > 90 * n_lines AS mostly_bullets
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    too_short OR repeated_phrases AS base_failed,
    NOT (base_failed OR many_symbols OR few_letters OR mostly_capitals)
        AND too_long::INT + odd_word_length::INT + repeated_lines::INT
            + trailing_ellipses::INT + mostly_bullets::INT <= 1 AS kept,
    n_lines, n_letters, n_capitals, n_ellipsis_lines, n_bullet_lines,
    too_short::BIGINT + 2 * repeated_phrases::INT + 4 * too_long::INT + 8 * odd_word_length::INT
        + 16 * many_symbols::INT + 32 * repeated_lines::INT + 64 * few_letters::INT + 128 * mostly_capitals::INT
        + 256 * trailing_ellipses::INT + 512 * mostly_bullets::INT AS failures,
    2 AS policy_version
FROM judged
