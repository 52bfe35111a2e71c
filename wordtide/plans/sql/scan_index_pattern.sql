-- Documents of every index named like 'wordidx-*'.
SELECT index_name, doc_id, word, word_count FROM index_docs
WHERE index_name LIKE 'wordidx-%'
