"""DuckDB reference queries for testing the corpus reports that can be expressed in SQL."""

from pixelvet.llm.queries import SITE_RULES
from pixelvet.llm.url_filter import SOFT_TERMS, STRICT_TERMS

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

URL_VERDICTS = rf"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in SITE_RULES)}),
soft(term, weight) AS (VALUES {", ".join(map(str, SOFT_TERMS.items()))}),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        list_distinct(regexp_extract_all(lower(url_decode(coalesce(url, ''))), '\pL+')) AS words
    FROM pages
), counted AS (
    SELECT *, CAST(len(list_intersect(words, {list(STRICT_TERMS)})) AS INT) AS strict_hits,
        (SELECT CAST(count(*) AS INT) FROM soft WHERE list_contains(words, term)) AS soft_hits,
        (SELECT sum(weight) FROM soft WHERE list_contains(words, term)) AS soft_weight
    FROM parsed
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
    coalesce(r.verdict, if(strict_hits > 0 OR (soft_hits >= 2 AND soft_weight >= 1), 'block', 'allow')) AS verdict,
    strict_hits, soft_hits
FROM counted p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

_WORDS_EXPR = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS_EXPR} AS words FROM benchmark),
texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), stretches AS (
    SELECT doc_id, position,
        list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), phrases AS (
    SELECT doc_id, position, size, array_to_string(ahead[:size], ' ') AS phrase
    FROM stretches JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
), hits AS (
    SELECT doc_id, item_id, unnest(range(position, position + size)) AS position
    FROM phrases JOIN windows USING (size, phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
