-- uses: word_frequencies
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS place, word, count,
       14 + 30 * count / max(count) OVER () AS weight
FROM word_frequencies
QUALIFY place <= 20
