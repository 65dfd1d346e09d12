"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(10, len(words)) AS n FROM worded WHERE is_item AND len(words) > 0
), placed AS (
    SELECT is_item, id, len(words) AS total, unnest(words) AS word,
        generate_subscripts(words, 1) AS start
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), windows AS (
    SELECT is_item, id, n, start, words[:n] AS passage
    FROM ahead JOIN lengths ON n <= len(words) AND (NOT is_item OR n = least(10, total))
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.n)) AS word
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start, len(words) AS total
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), ahead AS (
    SELECT *, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY start)
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, shingle FROM ahead WHERE start = 1 OR start + 4 <= total)
), links AS (
    SELECT a.doc_id AS other, b.doc_id AS further
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, further FROM reached JOIN links USING (other)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY ALL
"""

CONVERSATION_PREFIXES = """
WITH stored AS (
    SELECT conv_id, list(item ORDER BY turn NULLS FIRST, item) AS turns
    FROM (SELECT *, [coalesce(role, ''), coalesce(text, '')] AS item FROM conversations)
    GROUP BY conv_id
), headed AS (
    -- The CRC-32 of the id's digits, a bit at a time.
    SELECT *, xor(4294967295, list_reduce(
        flatten([[ascii(digit) >> n FOR n IN range(8)] FOR digit IN split(conv_id::VARCHAR, '')]),
        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295)) % 6 AS head
    FROM stored
), rebuilt AS (
    SELECT own.conv_id, list_concat(base.turns[:own.head], own.turns[own.head + 1:]) AS turns
    FROM headed AS own LEFT JOIN stored AS base ON base.conv_id = own.conv_id - own.conv_id % 100
), nodes AS (
    SELECT turns[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        bool_and(depth = len(turns)) AS is_leaf, count(DISTINCT turns[depth + 1]) AS n_children,
        string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (depth = len(turns)) AS ends
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM rebuilt) GROUP BY ALL
), subtrees AS (
    SELECT prefix[:above] AS top, count(*) FILTER (is_leaf) AS n_leaves,
        sum((n_convs - 1) * coalesce(length(prefix[-1][2]), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes) GROUP BY ALL
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, node.n_children,
    n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes AS node JOIN subtrees ON top = node.prefix
LEFT JOIN nodes AS parent
    ON parent.depth = node.depth - 1 AND parent.prefix = array_pop_back(node.prefix)
"""

FREQUENT_PHRASES = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[start:start + size - 1] AS gram, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM pieces), range(1, 4) AS sizes(size)
    WHERE start + size - 1 <= len(words) GROUP BY ALL
), candidates AS (
    FROM counts WHERE len(gram) > 1 AND f >= 10
), absorbing AS (
    SELECT lang, unnest([gram[:2], gram[2:]]) AS gram, f FROM candidates WHERE len(gram) = 3
), cuts AS (
    SELECT *, unnest(range(1, len(gram))) AS k
    FROM candidates AS short ANTI JOIN absorbing AS longer
        ON longer.lang = short.lang AND longer.gram = short.gram AND 100 * longer.f >= 50 * short.f
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.gram, ' ') AS phrase, cuts.f AS a, head.f AS l,
        rest.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.gram = cuts.gram[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.gram = cuts.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
