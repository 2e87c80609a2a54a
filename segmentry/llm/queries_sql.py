"""DuckDB reference queries for the corpus job outputs that SQL can express. Tests compare the jobs against them."""

from segmentry.llm.quality import STOP_WORDS

QUALITY_REPORT_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM places WINDOW along AS (PARTITION BY row_no ORDER BY place)
), twins AS (
    SELECT row_no, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS covered FROM twins) GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           length(regexp_replace(body, '[^\p{{Lu}}]', '', 'g')) AS n_capitals,
           len([word FOR word IN words IF list_contains({sorted(STOP_WORDS)}, lower(word))
                AND (word = upper(word) OR word[2:] = lower(word[2:]))]) AS n_stop_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN repeats USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(10 * n_letters < 7 * word_chars, 'few_letters', NULL),
        if(10 * n_capitals > 3 * n_letters, 'capitals', NULL),
        if(100 * n_stop_words < 8 * n_words, 'few_stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * n_ellipsis_lines > 3 * n_lines, 'cut_off_lines', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

BASE_NOTICES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases AS (
    SELECT row_no, place, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS three,
           lead(word, 3) OVER along AS fourth
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
), notices AS (
    SELECT row_no, place, CASE WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
                               WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
                               WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM phrases WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN notices USING (row_no) GROUP BY row_no, doc_id, n_words
"""

UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE checksums(doc_id, n_bits, state) AS (
    SELECT DISTINCT doc_id, 0, 4294967295 FROM documents WHERE doc_id IS NOT NULL
    UNION ALL
    SELECT doc_id, n_bits + 1,
           xor(state >> 1, 3988292384 * (xor(state, ascii((doc_id::VARCHAR)[n_bits // 8 + 1]) >> (n_bits % 8)) & 1))
    FROM checksums WHERE n_bits < 8 * length(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(arg_max(state, n_bits), 4294967295) % 5 AS fold FROM checksums GROUP BY doc_id
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(fold = 1, false) AS held_out, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents LEFT JOIN folds USING (doc_id)
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(words, '')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (SELECT coalesce(sum(n), 0) + 0.5 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY row_no, doc_id, held_out
"""

SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels(step, words_per_weight) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (1.5 * sum(source_size) - sum(if(weight * words_per_weight > 2 * source_size, 2 * source_size, 0)))
               / sum(if(weight * words_per_weight > 2 * source_size, 0, weight))
        FROM sources)
    FROM levels WHERE step < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
