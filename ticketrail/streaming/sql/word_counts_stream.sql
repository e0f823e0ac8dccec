-- uses: search_index_stream, stop_words
SELECT term AS word, sum(tf)::BIGINT AS count
FROM search_index_stream
WHERE regexp_full_match(term, '[a-z]+') AND term NOT IN (SELECT word FROM stop_words)
GROUP BY term
