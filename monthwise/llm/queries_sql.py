"""The corpus queries that plain SQL can state, for DuckDB. The tests compare the two."""

LINE_DEDUP = """
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents),
lines AS MATERIALIZED (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM split)),
common AS (
    SELECT key, min(doc_id) AS keeper FROM lines WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM lines LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

URL_VERDICTS = """
WITH rules(action, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')),
parts AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, string_agg(word, ' ') OVER five AS shingle FROM placed
          WINDOW five AS (
              PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))
    WHERE place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT here, there FROM shared JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * overlap >= 75 * (a.size + b.size - overlap)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links ON other = here)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BENCHMARK_SEARCH = f"""
WITH postings AS MATERIALIZED (
    SELECT row_no, doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row_no) AS size
    FROM (SELECT row_no, doc_id, {_TERMS_SQL}
          FROM (SELECT row_number() OVER () AS row_no, * FROM documents))
    GROUP BY row_no, doc_id, term),
corpus AS (SELECT count(DISTINCT row_no) AS documents, sum(tf) AS terms FROM postings),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, documents),
scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf
                         // (1000 * tf + 8 * (10 + 90 * size * documents // terms))))::BIGINT
               AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term), corpus
    GROUP BY item_id, row_no, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

STORED_CONVERSATIONS_CTE = """stored AS (
    SELECT conv_id,
           list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role, text) AS turns
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
          FROM conversations WHERE conv_id IS NOT NULL)
    GROUP BY conv_id)"""

# Completes a statement that has defined ``paths``: each ``conv_id`` with its list of ``turns``.
TRIE_CTES = """members AS (
    SELECT conv_id, len(turns) = depth AS ends, depth, turns[:depth] AS prefix
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM paths)),
nodes AS MATERIALIZED (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs, bool_and(ends) AS is_leaf,
           (count(*) - 1) * coalesce(length(prefix[depth].text), 0) AS saved,
           sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (ends), ''))
               AS ends_sha256
    FROM members GROUP BY prefix, depth),
subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (depth = top + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes) GROUP BY 1)
SELECT n.conv_id, n.depth, CASE WHEN n.depth > 0 THEN parent.conv_id END AS parent_conv_id,
       n.n_convs, n_children, n_leaves, saved_tokens, n.ends_sha256
FROM nodes n JOIN subtrees USING (prefix)
JOIN nodes parent ON parent.prefix = n.prefix[:greatest(n.depth - 1, 0)]
"""

CONVERSATION_TRIE = (
    f"WITH {STORED_CONVERSATIONS_CTE}, paths AS (FROM stored), {TRIE_CTES}"
)
