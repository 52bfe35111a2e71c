-- Largest count per word over the dashboard indices.
SELECT word, max(word_count) AS metric FROM (SELECT * FROM index_docs WHERE starts_with(index_name, 'wordidx') AND word IS NOT NULL AND length(word) <= 256) WHERE word_count IS NOT NULL GROUP BY word
