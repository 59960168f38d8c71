"""Brute-force DuckDB reference queries for the jobs whose results do not depend on the algorithm used."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(first, first + size)) AS word
        FROM stretches JOIN windows USING (size, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

WORDS_IN_REPEATED_PASSAGES = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS first,
           unnest([array_to_string(words[i : i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM docs
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS place, true AS gone
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), rest AS (
    SELECT doc_id, count(gone) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN rest USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable GROUP BY doc_id
"""

# The list_reduce call computes CRC-32 bit by bit. Each prefix is identified by the list of its turns' dense ranks
# among all distinct turns.
SHARED_CONVERSATION_PREFIXES = r"""
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), turns AS (
    SELECT conv_id,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS place,
        dense_rank() OVER (ORDER BY role, text) AS kind,
        len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS words
    FROM filled
), id_bits AS (
    SELECT conv_id,
        flatten([[(ascii(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN string_split(conv_id::VARCHAR, '')]) AS bits
    FROM turns WHERE place = 1
), heads AS (
    SELECT conv_id,
        3 - list_reduce([4294967295] || bits, lambda c, b: xor(c >> 1, (xor(c, b) & 1) * 3988292384)) % 4 AS head
    FROM id_bits
), rebuilt AS (
    SELECT heads.conv_id, place, kind, words
    FROM heads JOIN turns ON turns.conv_id = heads.conv_id - heads.conv_id % 20 AND place <= head
    UNION ALL
    SELECT conv_id, place, kind, words FROM heads JOIN turns USING (conv_id) WHERE place > head
    UNION ALL
    SELECT conv_id, 0, 0, 0 FROM heads
), prefixes AS (
    SELECT conv_id, words, list(kind) OVER in_order AS path, lead(kind) OVER in_order IS NULL AS is_whole
    FROM rebuilt WINDOW in_order AS (PARTITION BY conv_id ORDER BY place)
), nodes AS (
    SELECT path, path[:-2] AS parent, min(conv_id) AS conv_id, count(*) AS n_convs, min(words) AS words,
        coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (is_whole), '') AS endings
    FROM prefixes GROUP BY path
), children AS (
    SELECT parent AS path, count(*) AS n_children FROM nodes GROUP BY parent
), subtrees AS (
    SELECT path[:n] AS top, count_if(n_children IS NULL) AS n_leaves, sum((n_convs - 1) * words) AS saved_tokens
    FROM (SELECT *, unnest(generate_series(1, len(path))) AS n FROM nodes LEFT JOIN children USING (path))
    GROUP BY top
)
SELECT node.conv_id, len(node.path) - 1 AS depth, above.conv_id AS parent_conv_id, node.n_convs,
    coalesce(n_children, 0) AS n_children, n_leaves::BIGINT AS n_leaves, saved_tokens::BIGINT AS saved_tokens,
    sha256(node.endings) AS ends_sha256
FROM nodes AS node
JOIN subtrees ON top = node.path
LEFT JOIN children ON children.path = node.path
LEFT JOIN nodes AS above ON above.path = node.parent
"""
