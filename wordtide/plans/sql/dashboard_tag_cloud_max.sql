-- Dashboard cloud: top 50 words by largest count, fonts 18 to 72.
WITH
top AS (SELECT word, metric FROM (SELECT word, max(word_count) AS metric FROM (SELECT * FROM index_docs WHERE starts_with(index_name, 'wordidx') AND word IS NOT NULL AND length(word) <= 256) WHERE word_count IS NOT NULL GROUP BY word) ORDER BY metric DESC, word LIMIT 50)
SELECT word, metric,
       coalesce(18 + (54 * (metric - min(metric) OVER ())::DOUBLE)
                     / nullif(max(metric) OVER () - min(metric) OVER (), 0), 72) AS font_size
FROM top
