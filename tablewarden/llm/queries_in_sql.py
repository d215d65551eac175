"""What four of the queries return, stated independently as plain SQL for DuckDB.

The statements are meant for small corpora. The tests compare them with the queries.
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, width = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
), judged AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

_LOWER_CASE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _LOWER_CASE.format("coalesce(text, '')")
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT DISTINCT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item, words, width, item_place, words[item_place + 1 : item_place + width] AS passage
    FROM items, unnest(range(len(words) - width + 1)) AS places(item_place)
), text_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
        unnest([words[p + 1 : p + width] FOR p IN range(len(words) - width + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM items)
), hit_words AS (
    SELECT DISTINCT doc_id, item, words, place - item_place AS distance, place,
        unnest(range(place, place + width)) AS hit
    FROM text_windows JOIN item_windows USING (passage)
), chained AS (
    SELECT *, place - dense_rank() OVER (PARTITION BY doc_id, item, words, distance ORDER BY place) AS run
    FROM hit_words
), measured AS (
    SELECT *, count(DISTINCT hit) OVER (PARTITION BY doc_id, item, words, distance, run) AS length
    FROM chained
)
SELECT doc_id, any_value(len(texts.words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated, coalesce(max(length), 0) AS longest_match
FROM texts LEFT JOIN measured USING (doc_id)
GROUP BY doc_id
"""

_LINE_KEY = _LOWER_CASE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

SHARED_LINES_SQL = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
), keyed AS (
    SELECT *, {_LINE_KEY} AS line_key FROM placed
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
        AND doc_id < max(doc_id) OVER holders AS goes
    FROM keyed
    WINDOW holders AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingled AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words
        ELSE list_distinct([words[p] || ' ' || words[p + 1] FOR p IN range(1, len(words))])
    END AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS (
    SELECT one.doc_id, other.doc_id AS linked
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, linked FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
    min(reached) = doc_id AS kept
FROM shingled JOIN reachable USING (doc_id)
GROUP BY doc_id
"""
