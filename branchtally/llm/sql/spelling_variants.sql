-- uses: written_words
WITH RECURSIVE
words AS (SELECT word, count(*) AS n FROM written_words WHERE length(word) >= 7 GROUP BY word HAVING n >= 2),
cuts AS (
    SELECT word, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
links AS (
    SELECT a.word, b.word AS near FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT cuts.word, rest FROM cuts JOIN words ON words.word = rest
    UNION SELECT rest, cuts.word FROM cuts JOIN words ON words.word = rest
),
best AS (
    SELECT links.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS near, max(n) AS near_n
    FROM links JOIN words ON words.word = near
    GROUP BY links.word
),
formed AS (
    SELECT
        word, if(near_n >= 10 * n, near, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(near_n >= 10 * n, near_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
walks AS (
    SELECT word, word AS root, form AS next FROM formed
    UNION ALL SELECT walks.word, formed.word, formed.form FROM walks JOIN formed ON formed.word = next
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN walks USING (word) WHERE next IS NULL
