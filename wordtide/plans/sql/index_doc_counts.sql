-- Documents per catalogued index.
SELECT c.index_name, coalesce(d.n, 0)::BIGINT AS n_docs, coalesce(d.n, 0) > 0 AS has_data
FROM index_catalog c
LEFT JOIN (SELECT index_name, count(*) AS n FROM index_docs GROUP BY index_name) d USING (index_name)
