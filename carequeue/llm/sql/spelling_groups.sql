WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING count(*) >= 2
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), deletions AS (
    SELECT DISTINCT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
), neighbours AS (
    SELECT links.word, count(*) AS n_near, max(n) AS best_n, first(near ORDER BY n DESC, near) AS best
    FROM (
        SELECT a.word, b.word AS near FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
        UNION ALL SELECT word, rest FROM deletions
        UNION ALL SELECT rest, word FROM deletions
    ) links JOIN words ON words.word = near
    GROUP BY links.word
), formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 10 * n, best, NULL) AS form, if(best_n >= 10 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), followed AS (
    SELECT word, word AS root, form AS onward FROM formed
    UNION ALL
    SELECT followed.word, onward, form FROM followed JOIN formed ON formed.word = onward
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN followed USING (word) WHERE onward IS NULL
