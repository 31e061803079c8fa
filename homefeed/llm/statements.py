"""Reference implementations of selected queries in plain DuckDB SQL. They assume unique ids."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT item, words, least(len(words), 10) AS width
    FROM worded WHERE item IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT item, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM worded WHERE item IS NULL
    )
), phrases AS (
    SELECT doc_id, place, width, array_to_string(words[1 : width], ' ') AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS hit
        FROM phrases JOIN windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item IS NULL
"""

DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number, lead(number, 2) OVER along AS last_number,
        [content, lead(content) OVER along, lead(content, 2) OVER along] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content != ''
    WINDOW along AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS gone
    FROM later
), counted AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
        count(*) FILTER (gone AND after_gone IS NULL) AS n_passages,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS kept
    FROM (
        SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY number) AS after_gone
        FROM lines LEFT JOIN covered USING (doc_id, number)
    )
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
    coalesce(n_passages, 0) AS n_passages, coalesce(kept, text) AS text
FROM documents LEFT JOIN counted USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL)
            AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
