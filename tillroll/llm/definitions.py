"""DuckDB SQL reference implementations of the deduplication queries, used by the tests."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""

REPEATED_WORDS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM (SELECT * EXCLUDE run, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

REPEATED_BYTES_SQL = r"""
WITH bytes AS (
    SELECT doc_id, unnest(list) AS byte, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(text), '..') AS list FROM documents)
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(byte, '') OVER ahead, NULL) AS run
    FROM bytes
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
seen AS (
    SELECT doc_id, place, byte,
        run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS earlier
    FROM windows
),
marked AS (
    SELECT *, bool_or(earlier) OVER (in_order ROWS 49 PRECEDING) AS gone,
        bool_or(earlier) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS after_gone
    FROM seen
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (gone AND after_gone IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 4], ' ')
            FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts
        WHERE len(words) > 0
    )
),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable (doc_id, found) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON found = links.doc_id
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(found) AS component_id,
    doc_id = min(found) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
"""
