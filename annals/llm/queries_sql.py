"""Brute-force (all-pairs) reference SQL for the corpus queries that DuckDB can express."""

EXACT_TOP_K = """
    WITH vectors AS (
        SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS v
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0) AS BIGINT)
                AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id)
    SELECT query_id,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER)
            AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 10"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id,
            concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 2, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
        WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM worded
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""
