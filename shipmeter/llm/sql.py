"""Brute-force DuckDB SQL reference implementations that tests compare some queries against."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [concat(array_to_string(words[i:i + 4], ' '))
         FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, class_id, count(*) OVER (PARTITION BY coalesce(text, '')) AS n_copies, n_links
FROM documents
JOIN (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 19)) AS start,
        unnest([array_to_string(words[i:i + 19], ' ')
                FOR i IN generate_series(1, len(words) - 19)]) AS passage
    FROM split
), repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), removed AS (
    SELECT doc_id, unnest(generate_series(start, start + 19)) AS place FROM repeats
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place FROM split
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, unnest(generate_series(1, len(lines))) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM placed
), shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(keeper <> doc_id, false) AS dropped
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT *, least(len(words), 10) AS width FROM split WHERE item IS NOT NULL AND len(words) > 0
), sized AS (
    SELECT * FROM items
    UNION ALL
    SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) FROM split WHERE item IS NULL
), windows AS (
    SELECT doc_id, item, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
                FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM sized
), hits AS (
    SELECT found.doc_id, wanted.item,
        unnest(generate_series(found.start, found.start + found.width - 1)) AS place
    FROM windows found JOIN windows wanted USING (phrase)
    WHERE found.item IS NULL AND wanted.item IS NOT NULL
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE item IS NULL
"""

SOURCE_DIVERGENCE = r"""
WITH filled AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), tokens AS MATERIALIZED (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM filled
), kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5)
        // sum(count(*) + 5) OVER (PARTITION BY lang) AS lang_share
    FROM tokens GROUP BY lang, term HAVING count(DISTINCT document) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM filled
), dense AS MATERIALIZED (
    SELECT lang, source, term, lang_share, count(document) AS occurrences,
        1 + 1000000000::HUGEINT * (count(document) + 5)
            // sum(count(document) + 5) OVER (PARTITION BY lang, source) AS own_share
    FROM sources JOIN kept USING (lang) LEFT JOIN tokens USING (lang, source, term)
    GROUP BY lang, source, term, lang_share
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum(abs(ours.own_share - theirs.own_share)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN dense ours ON ours.lang = a.lang AND ours.source = a.source
    LEFT JOIN dense theirs
        ON theirs.lang = b.lang AND theirs.source = b.source AND theirs.term = ours.term
    GROUP BY a.lang, a.source, b.source
    UNION ALL
    SELECT lang, source, 'term', term, own_share - lang_share
    FROM dense WHERE occurrences > 0 AND own_share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, coalesce(
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.vector, found.vector)]), 0) AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
"""
