"""Expected-result SQL (DuckDB dialect) for the exact searches in ``veriyol.plans.search``.

Exact search is a brute-force ranking of every corpus item for every request, which an
in-process engine can afford on test-sized tables; the Spark jobs never form all pairs.
"""

VECTOR_INPUTS = """
WITH q AS (SELECT DISTINCT ON (query_id) query_id, space, coalesce(top_k, 50) AS k, bits,
             list_transform(features, lambda x: x::DOUBLE) AS vec FROM search_queries),
bq AS (SELECT query_id, k, bits FROM q WHERE space = 'bits' AND len(bits) = 48
         AND len(list_filter(bits, lambda x: x IS NULL OR x NOT IN (0, 1))) = 0),
fq AS (SELECT query_id, k, vec FROM q WHERE space = 'features' AND len(vec) = 64
         AND len(list_filter(vec, lambda x: x IS NULL)) = 0),
bc AS (SELECT vector_id AS id, bits FROM bit_vectors WHERE len(bits) = 48
         AND len(list_filter(bits, lambda x: x IS NULL OR x NOT IN (0, 1))) = 0),
fc AS (SELECT DISTINCT ON (image_id) image_id AS id,
         list_transform(features, lambda x: x::DOUBLE) AS vec FROM image_features
       WHERE len(features) = 64 AND len(list_filter(features, lambda x: x IS NULL)) = 0),
bp AS (SELECT bq.query_id, bq.k, bc.id, list_sum(bq.bits) AS sq, list_sum(bc.bits) AS si,
         list_inner_product(bq.bits::DOUBLE[], bc.bits::DOUBLE[]) AS inter
       FROM bq, bc),
fp AS (SELECT fq.query_id, fq.k, fc.id,
         1 - list_inner_product(fq.vec, fc.vec)
           / (sqrt(list_inner_product(fq.vec, fq.vec)) * sqrt(list_inner_product(fc.vec, fc.vec)))
           AS cos_d,
         list_distance(fq.vec, fc.vec) AS euc_d,
         list_inner_product(fq.vec, fq.vec) = 0 OR list_inner_product(fc.vec, fc.vec) = 0 AS zero
       FROM fq, fc),
d AS (
  SELECT 'jaccard' AS metric, query_id, k, id, 1 - inter / (sq + si - inter) AS distance
  FROM bp WHERE sq > 0 AND si > 0
  UNION ALL
  SELECT 'hamming', query_id, k, id, (sq + si - 2 * inter)::DOUBLE FROM bp
  UNION ALL
  SELECT 'cosine', query_id, k, id, cos_d FROM fp WHERE NOT zero
  UNION ALL
  SELECT 'euclidean', query_id, k, id, euc_d FROM fp),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, query_id ORDER BY distance, id) AS rank
      FROM d)
"""

EXACT_KNN_SEARCH = VECTOR_INPUTS + """
SELECT metric, query_id, rank::INTEGER AS rank, id, distance FROM r WHERE rank <= k
"""

COMPARE_RETRIEVALS = VECTOR_INPUTS + """,
a AS (SELECT query_id, rank, id FROM r WHERE metric = 'jaccard' AND rank <= k),
b AS (SELECT query_id, rank, id FROM r WHERE metric = 'hamming' AND rank <= k),
na AS (SELECT query_id, count(*) AS n FROM a GROUP BY query_id),
nb AS (SELECT query_id, count(*) AS n FROM b GROUP BY query_id),
ov AS (SELECT a.query_id, count(*) AS n FROM a JOIN b USING (query_id, id) GROUP BY a.query_id),
fd AS (SELECT coalesce(a.query_id, b.query_id) AS query_id,
         min(coalesce(a.rank, b.rank)) AS first_diff
       FROM a FULL JOIN b ON a.query_id = b.query_id AND a.rank = b.rank
       WHERE a.id IS DISTINCT FROM b.id GROUP BY 1)
SELECT bq.query_id, coalesce(na.n, 0)::INTEGER AS n_a, coalesce(nb.n, 0)::INTEGER AS n_b,
  coalesce(ov.n, 0)::INTEGER AS overlap,
  coalesce(fd.first_diff - 1, least(coalesce(na.n, 0), coalesce(nb.n, 0)))::INTEGER
    AS common_prefix
FROM bq LEFT JOIN na USING (query_id) LEFT JOIN nb USING (query_id)
  LEFT JOIN ov USING (query_id) LEFT JOIN fd USING (query_id)
"""

INVALID_VECTORS = """
SELECT DISTINCT 'bit_vectors' AS corpus, vector_id AS id,
  CASE WHEN bits IS NULL THEN 'null vector'
       WHEN len(bits) <> 48 THEN 'length ' || len(bits)
       ELSE 'value other than 0 or 1' END AS reason
FROM bit_vectors
WHERE bits IS NULL OR len(bits) <> 48
   OR len(list_filter(bits, lambda x: x IS NULL OR x NOT IN (0, 1))) > 0
UNION ALL
SELECT DISTINCT 'image_features', image_id,
  CASE WHEN features IS NULL THEN 'null vector'
       WHEN len(features) <> 64 THEN 'length ' || len(features)
       ELSE 'null value' END
FROM image_features
WHERE features IS NULL OR len(features) <> 64
   OR len(list_filter(features, lambda x: x IS NULL)) > 0
"""
