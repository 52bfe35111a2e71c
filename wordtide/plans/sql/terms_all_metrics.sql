-- Max, sum and document count per word side by side.
SELECT word, max(word_count) AS max_count, sum(word_count)::BIGINT AS sum_count,
       count(*)::BIGINT AS doc_count
FROM (SELECT * FROM index_docs WHERE starts_with(index_name, 'wordidx') AND word IS NOT NULL AND length(word) <= 256) GROUP BY word
