-- Indexed words longer (in code points) than their index's keyword cap.
SELECT d.index_name, d.doc_id, length(d.word)::INTEGER AS word_length,
       coalesce(c.keyword_cap, 256)::INTEGER AS cap
FROM index_docs d LEFT JOIN index_catalog c USING (index_name)
WHERE d.word IS NOT NULL AND length(d.word) > coalesce(c.keyword_cap, 256)
