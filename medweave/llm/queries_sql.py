"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed entirely in SQL."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (SELECT asking.vec_id AS query_id, other.vec_id,
                 list_inner_product(asking.vector, other.vector)::BIGINT AS score
          FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id WHERE asking.vec_id % 50 = 0)
    QUALIFY rank <= 5"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, shingle
        FROM (SELECT doc_id, unnest(list_transform(
                  range(1, greatest(len(words) - 1, 2)), lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2])
              )) AS shingle FROM worded WHERE len(words) > 0)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
    reached AS (
        SELECT doc_id, doc_id AS node FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = node)
    SELECT doc_id, n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2"""
