"""Independent DuckDB SQL reference queries for the jobs' expected output on the corpus tables.

The tests compare job output against these queries; the jobs never run them. Some queries cover
only the columns that do not depend on a model or on randomness.
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
        list_inner_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 50 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

LISTED_URL_RULES = """
WITH rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

LICENSE_PHRASES = r"""
WITH phrases(label, phrase) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])),
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, label, unnest(
        [p FOR p IN range(len(words)) IF words[p + 1 : p + len(phrase)] = phrase]) AS place
    FROM texts, phrases)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

SOURCE_SIZES = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+')) AS size
    FROM documents)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sizes
"""

_NEAREST_ENTRIES = """
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
    FROM components JOIN {codebooks} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1"""

_MOVED_ENTRIES = f"""
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, y) AS y
    FROM {{codebooks}} LEFT JOIN (FROM components JOIN ({_NEAREST_ENTRIES}) USING (vec_id, part))
        USING (part, entry, place)
    GROUP BY part, entry, place, y"""

# Assumes that all vectors have the same length and that it is a multiple of 16.
VECTOR_CODES = f"""
WITH vectors AS (FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
components AS (
    SELECT vec_id, place, place * 16 // len(embedding) AS part,
        floor(256 * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM vectors)),
initial AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS y
    FROM components QUALIFY entry < 64),
once AS ({_MOVED_ENTRIES.format(codebooks="initial")}),
twice AS ({_MOVED_ENTRIES.format(codebooks="once")}),
codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
        sum(distance)::BIGINT AS error
    FROM ({_NEAREST_ENTRIES.format(codebooks="twice")}) GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM twice) AS codebooks_sha256
FROM codes JOIN vectors USING (vec_id)
"""
