-- The filler words that the word cloud leaves out.
SELECT unnest(['and', 'the', 'please', 'with', 'no', 'add', 'make', 'it']) AS word
