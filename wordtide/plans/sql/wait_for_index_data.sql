-- Documents of the main index and whether it holds any.
SELECT 'wordidx-s000' AS index_name, count(*)::BIGINT AS n_docs, count(*) > 0 AS has_data
FROM index_docs WHERE index_name = 'wordidx-s000'
