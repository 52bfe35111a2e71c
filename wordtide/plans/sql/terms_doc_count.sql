-- Number of documents per word over the dashboard indices.
SELECT word, count(*)::BIGINT AS metric FROM (SELECT * FROM index_docs WHERE starts_with(index_name, 'wordidx') AND word IS NOT NULL AND length(word) <= 256) GROUP BY word
