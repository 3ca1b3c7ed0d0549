"""Brute-force DuckDB reference queries for testing the corpus plans that can be expressed in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BACKOFF_SCORES = f"""
    WITH split AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS c, unnest(range(len(words))) AS place FROM split),
    trigrams AS (
        SELECT *, lag(c, 2) OVER text AS a, lag(c) OVER text AS b FROM placed
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    ),
    elsewhere AS (
        SELECT doc_id, place,
            count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
            count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc_id) AS n1,
            count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
            count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
        FROM trigrams
    ),
    scored AS (
        SELECT doc_id, n1, n3, CASE
            WHEN n3 > 0 THEN n3 / lag(n2) OVER text
            WHEN n2 > 0 THEN pow(0.4, least(place, 2) - 1) * n2 / lag(n1) OVER text
            WHEN n1 > 0 THEN pow(0.4, least(place, 2)) * n1 / n0
            ELSE pow(0.4, least(place, 2) + 1) / (n0 + 1) END AS score
        FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(score) AS n_words, count(*) FILTER (n1 = 0) AS n_unknown,
        count(*) FILTER (n3 > 0) AS n_full_order, coalesce(sum(log10(score)), 0) AS log10_score,
        pow(10, -avg(log10(score))) AS perplexity
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS following FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle FROM placed
        WHERE following IS NOT NULL OR n = 1
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
    )
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
        min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach GROUP BY doc_id
"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP = f"""
    WITH split AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words, least(len(words), 10) AS span FROM benchmark),
    windows AS (
        SELECT item, span,
            unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
        FROM items WHERE span > 0
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    ahead AS (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS words
        FROM placed
    ),
    passages AS (
        SELECT doc_id, place, span, array_to_string(words[:span], ' ') AS passage
        FROM ahead, (SELECT DISTINCT span FROM windows)
    ),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + span)) AS hit FROM passages JOIN windows USING (span, passage)
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
            strlen(payload) >= 1000 AND page_id != last_id AS is_revisit
        FROM pages
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        IF(is_revisit, 'revisit', 'response') AS record_type, IF(is_revisit, last_id, NULL) AS refers_to
    FROM payloads
"""
