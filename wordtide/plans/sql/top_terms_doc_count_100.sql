-- The 100 words in the most documents of the dashboard indices.
WITH b AS (SELECT word, count(*)::BIGINT AS metric FROM (SELECT * FROM index_docs WHERE starts_with(index_name, 'wordidx') AND word IS NOT NULL AND length(word) <= 256) GROUP BY word)
SELECT row_number() OVER (ORDER BY metric DESC, word)::INTEGER AS rank, word, metric
FROM b ORDER BY metric DESC, word LIMIT 100
