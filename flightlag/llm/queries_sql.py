"""Simple DuckDB SQL reference implementations of the corpus queries, for small tables."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS w FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS w, least(len(w), 10) AS span
    FROM benchmark
),
wanted AS (
    SELECT item_id, span, unnest([w[i : i + span - 1] FOR i IN range(1, len(w) - span + 2)]) AS own
    FROM items WHERE span > 0
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - span + 2)) AS start,
        unnest([w[i : i + span - 1] FOR i IN range(1, len(w) - span + 2)]) AS own
    FROM docs, (SELECT DISTINCT span FROM wanted)
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + span)) AS word
    FROM windows JOIN wanted USING (own)
)
SELECT doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, len(w)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([w[i : i + 3] FOR i IN range(1, greatest(len(w) - 2, 2))]) AS own
    FROM docs WHERE len(w) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y USING (own)
    GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY ALL
"""

DEDUPLICATED_PASSAGES = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS w FROM documents
),
words AS (SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM docs),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 33)) AS start,
        unnest([array_to_string(w[i : i + 34], ' ') FOR i IN range(1, len(w) - 33)]) AS own
    FROM docs
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY own) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(string_split_regex({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')),
            '[^\x20\x09]+') AS w
    FROM documents
),
occurrences AS (
    SELECT lang, unnest([w[i : i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS w
    FROM pieces, range(1, 4) AS sizes(size)
),
counts AS (SELECT lang, w, count(*) AS f FROM occurrences GROUP BY ALL),
candidates AS (SELECT lang, w, f AS a FROM counts WHERE len(w) > 1 AND f >= 10),
inner_pairs AS (SELECT lang, unnest([w[1:2], w[2:3]]) AS w, a FROM candidates WHERE len(w) = 3),
cuts AS (
    SELECT c.*, unnest(range(1, len(c.w))) AS k
    FROM candidates c ANTI JOIN inner_pairs p
        ON p.lang = c.lang AND p.w = c.w AND 100 * p.a >= 50 * c.a
),
scored AS (
    SELECT c.lang, array_to_string(c.w, ' ') AS phrase, a, x.f AS l, y.f AS r,
        CAST(1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f) AS BIGINT) AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.w = c.w[1 : k]
    JOIN counts y ON y.lang = c.lang AND y.w = c.w[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.w ORDER BY score, k) = 1
),
sizes AS (SELECT lang, CAST(sum(len(w)) AS BIGINT) AS n FROM pieces GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""
