-- A ten-word cloud per dashboard index, fonts scaled within each index.
WITH b AS (SELECT index_name, word, max(word_count) AS metric FROM (SELECT * FROM index_docs WHERE starts_with(index_name, 'wordidx') AND word IS NOT NULL AND length(word) <= 256)
           WHERE word_count IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY metric DESC, word) AS rn FROM b),
t AS (SELECT index_name, word, metric FROM r WHERE rn <= 10)
SELECT index_name, word, metric,
       coalesce(18 + (54 * (metric - min(metric) OVER w)::DOUBLE)
                     / nullif(max(metric) OVER w - min(metric) OVER w, 0), 72) AS font_size
FROM t WINDOW w AS (PARTITION BY index_name)
