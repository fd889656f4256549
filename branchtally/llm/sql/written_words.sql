-- uses: word_occurrences
SELECT word FROM word_occurrences
