"""Naive DuckDB SQL reference implementations of some ``queries``, used to validate results on small datasets."""

MAXIMAL_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), prefixes AS (
    SELECT conv_id,
        list_sort(list(md5(to_json({turn: turn, role: role, text: text}))) OVER so_far) AS prefix,
        list_sort(list(md5(to_json({turn: turn, role: role, text: text}))) OVER (PARTITION BY conv_id)) AS whole
    FROM turns WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST)
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(DISTINCT conv_id) AS n_copies
    FROM prefixes WHERE whole NOT IN (SELECT prefix FROM prefixes WHERE prefix <> whole)
    GROUP BY whole
), rendered AS (
    SELECT *, greatest(turn, 0) // 1024 AS part,
        replace(replace(role || chr(10) || text, '<|im_start|>', '< |im_start|>'), '<|im_end|>', '< |im_end|>') AS said,
        '<|im_start|>' || said || '<|im_end|>' || chr(10) AS whole_turn
    FROM turns JOIN maximal USING (conv_id)
), placed AS (
    SELECT *, length(said) - length(role) - 1 + length('<|im_end|>') AS body_chars, (
        sum(length(whole_turn)) OVER (PARTITION BY conv_id, part ORDER BY turn NULLS FIRST, role, text) - 1
    )::BIGINT AS stop
    FROM rendered
)
SELECT conv_id, part, n_copies, count(*) AS n_turns, string_agg(whole_turn, '' ORDER BY stop) AS text,
    coalesce(string_agg(concat(stop - body_chars, ':', stop) ORDER BY stop) FILTER (role = 'assistant'), '')
        AS trained_spans
FROM placed
GROUP BY ALL
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
), owners AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner <> doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (coalesce(owner, doc_id) = doc_id), ''))
        AS kept_sha256
FROM lines LEFT JOIN owners USING (key)
GROUP BY doc_id
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, width, place, hash(list(word) OVER ahead) AS content
    FROM words, (VALUES (3), (10), (201)) AS widths(width)
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = width
), covered AS (
    SELECT DISTINCT doc_id, width, unnest(range(place, place + width)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, width, content) > 1)
), repeats AS (
    SELECT doc_id, count(*) FILTER (width = 3) AS short_words, sum(length(word)) FILTER (width = 10) AS passage_chars,
        bool_or(width = 201) AS too_long
    FROM covered JOIN words USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(short_words, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 10 * coalesce(passage_chars, 0) <= 4 * word_chars AND too_long IS NOT TRUE AS kept,
    coalesce(passage_chars, 0)::BIGINT AS covered_chars
FROM split LEFT JOIN repeats USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT *, false AS is_item FROM documents UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)
), windows AS (
    SELECT item_id, width,
        unnest([words[start : start + width - 1] FOR start IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT doc_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM (
        SELECT doc_id, [words[start : start + width - 1] FOR start IN range(1, len(words) - width + 2)] AS runs
        FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
    )
), hits AS (
    SELECT doc_id, list_unique(flatten(list(range(place, place + width)))) AS hit,
        list_sort(list(DISTINCT item_id)) AS ids
    FROM runs JOIN windows USING (run) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0)::BIGINT AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
"""
