WITH split AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS words_covered
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(words_covered, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS n_letter_words,
           len([w FOR w IN words IF regexp_matches(w, '\p{Lu}\p{Lu}') AND NOT regexp_matches(w, '\p{Ll}')]) AS n_shouted_words,
           len([w FOR w IN words IF regexp_matches(w, '[\p{Cc}\x{FFFD}]')]) AS n_damaged_words
    FROM split LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *,
           (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::INT + 4 * (10 * n_symbols > n_words)::INT
           + 8 * (10 * n_dup_lines > 3 * n_lines)::INT + 16 * (word_chars < 3 * n_words OR word_chars > 12 * n_words)::INT
           + 32 * (5 * n_letter_words < 4 * n_words)::INT + 64 * (2 * n_shouted_words > n_words)::INT
           + 128 * (20 * n_damaged_words > n_words)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits % 4 > 0 AS base_failed,
       failure_bits IN (0, 8) AS kept, n_lines, n_letter_words, n_shouted_words, n_damaged_words, failure_bits
FROM ledger
