"""Unoptimised DuckDB SQL reference implementations of selected jobs, used to verify their results in tests."""

FORMATTED_CHATS = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), logged AS (
    SELECT conv_id,
           list({'role': role, 'text': text}
                ORDER BY turn NULLS LAST, md5(length(role) || ':' || role || text)) AS turns
    FROM turns GROUP BY conv_id
), continued AS (
    SELECT unnest([turns[:n] FOR n IN range(1, len(turns))]) AS turns FROM logged
)
SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, len(turns) AS n_turns, count(*) AS n_copies,
       array_to_string(['<|im_start|>' || t.role || chr(10) || t.text || '<|im_end|>' || chr(10)
                        FOR t IN turns], '') AS text
FROM logged ANTI JOIN continued USING (turns)
GROUP BY turns
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), item_windows AS (
    SELECT id AS item_id, size,
           unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT id, unnest(starts) AS start,
           unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts
          FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size
                FROM texts WHERE NOT is_item))
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS word
          FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM words
), counted AS (
    SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated FROM windows
), judged AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
