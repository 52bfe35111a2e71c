-- Whether each requested index existed, and its documents after the call.
WITH names(index_name) AS (VALUES ('wordidx-s000'), ('wordidx-new'))
SELECT n.index_name, c.index_name IS NOT NULL AS existed,
       (SELECT count(*) FROM index_docs d WHERE d.index_name = n.index_name AND c.index_name IS NOT NULL)::BIGINT AS n_docs
FROM names n LEFT JOIN index_catalog c USING (index_name)
