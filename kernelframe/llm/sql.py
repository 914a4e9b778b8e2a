"""Reference implementations of the text queries in DuckDB SQL, used by the tests to verify results."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256({_LOWER}) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY {_LOWER})
"""

REPEATED_LINES_SQL = rf"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (SELECT row_no, doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS pos FROM numbered),
keyed AS (SELECT *, regexp_replace({_LOWER}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE length(key) >= 40)
    GROUP BY key HAVING count(*) >= 5
),
judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS goes FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY pos) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS node, doc_id, count(*) AS copies, {_WORDS} AS words
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents) GROUP BY doc_id, text
),
starts AS (SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS pos, len(words) AS n FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word, 1) OVER next, lead(word, 2) OVER next) AS shingle
    FROM starts WINDOW next AS (PARTITION BY node ORDER BY pos) QUALIFY pos <= greatest(1, n - 2)
),
sizes AS MATERIALIZED (SELECT node, count(*) AS size FROM shingles GROUP BY node),
shared AS (SELECT a.node AS a, b.node AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE 100 * n >= 85 * (x.size + y.size - n)
),
reach AS (SELECT node, node AS root FROM split UNION SELECT b, root FROM reach JOIN links ON a = node AND root < b),
grouped AS (
    SELECT doc_id, copies, coalesce(size, 0) AS n_shingles, min(doc_id) OVER same AS component_id,
           (sum(copies) OVER same)::BIGINT AS group_size
    FROM split JOIN (SELECT node, min(root) AS root FROM reach GROUP BY node) USING (node) LEFT JOIN sizes USING (node)
    WINDOW same AS (PARTITION BY root)
)
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept, group_size
FROM (SELECT *, unnest(range(copies)) FROM grouped)
"""

_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(10, len(words)) AS width FROM benchmark),
windows AS MATERIALIZED (
    SELECT DISTINCT item_id, width, words[pos : pos + width - 1] AS words
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS pos FROM items WHERE width > 0)
),
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts),
ahead (row_no, pos, ten) AS (
    SELECT row_no, pos, list(word) OVER (PARTITION BY row_no ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
    FROM places
),
tried AS (SELECT row_no, pos, ten[1 : width] AS words FROM ahead, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT row_no, item_id, unnest(range(pos, pos + width)) AS hit FROM tried JOIN windows USING (words)),
found AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_no)
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
steps AS (SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders WHERE length(filter_order) = 5),
texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
marks AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
judged AS (
    SELECT part, good, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
    ) AS fails
    FROM split LEFT JOIN marks USING (doc_id)
),
fates AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_filter(range(1, 6), lambda at_step: contains(fails, filter_order[at_step]))[1], 6) AS goes_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
)
SELECT part, filter_order, step,
       sum(if(goes_at > step, n, 0))::BIGINT AS kept,
       sum(if(goes_at = step, n, 0))::BIGINT AS removed,
       sum(if(goes_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
       sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(goes_at = step AND good, n, 0))::BIGINT AS good_lost,
       sum(if(goes_at = step AND toxic, n, 0))::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM fates GROUP BY part, filter_order, step, letter
"""

HARD_NEGATIVES_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, if(vec_id % 7 = 0, (label::BIGINT + 1) % 10, label) AS label,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vec
    FROM embeddings WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id AS id, a.label = b.label AS is_alike,
           coalesce(list_sum(list_transform(list_zip(a.vec, b.vec), lambda z: z[1] * z[2])), 0)::BIGINT AS score
    FROM usable a, usable b WHERE a.vec_id % 100 = 0 AND a.vec_id != b.vec_id
),
positives AS (
    SELECT * FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, p.id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id))::INT AS rank,
       n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score QUALIFY rank <= 10
"""
