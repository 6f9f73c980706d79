-- A state is the initial of the last role so far. From the last row backward, each state keeps its best repair.
WITH RECURSIVE ordered AS (
    SELECT conv_id, turn, role, text, coalesce(left(role, 1), '') AS initial,
        right(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g'), 1) AS ending,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS place
    FROM turns
), marked AS (
    SELECT *, lag(initial) OVER (PARTITION BY conv_id ORDER BY place) || initial AS neighbours,
        CASE WHEN ending = '' THEN 'blank'
            WHEN place > min(place) OVER (PARTITION BY conv_id, role, text) THEN 'duplicate'
            WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault
    FROM ordered
), counts AS (
    SELECT conv_id, count(place) AS n_rows,
        coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0)::BIGINT AS gaps,
        count(*) FILTER (fault = 'blank') AS blank,
        count(*) FILTER (fault = 'duplicate') AS duplicate,
        count(*) FILTER (fault = 'truncated') AS truncated,
        count(*) FILTER (neighbours NOT IN ('su', 'ua', 'au')) AS illegal
    FROM (SELECT DISTINCT conv_id FROM conversations) LEFT JOIN marked USING (conv_id) GROUP BY conv_id
), allowed (state, reached) AS (
    VALUES ('', 's'), ('', 'u'), ('s', 'u'), ('u', 'a'), ('a', 'u')
), insertions AS (
    SELECT DISTINCT state, state AS reached, 0 AS cost, '' AS audit, []::VARCHAR[] AS lines FROM allowed
    UNION ALL
    SELECT i.state, a.reached, cost + 2, audit || 'I', list_append(lines, if(a.reached = 'u', 'user:', 'assistant:'))
    FROM insertions i JOIN allowed a ON a.state = i.reached WHERE a.reached <> 's' AND length(audit) < 2
), edits AS (
    SELECT conv_id, place, state, state AS reached, 3 AS cost, 'D' AS audit, []::VARCHAR[] AS lines
    FROM marked, (SELECT DISTINCT state FROM allowed)
    UNION ALL
    SELECT conv_id, place, state, reached, cost + (fault IS NOT NULL)::INT, audit, [coalesce(given, role) || ':' || text]
    FROM marked, allowed, (VALUES ('K', 0, NULL), ('R', 2, 'user'), ('R', 2, 'assistant')) choices (audit, cost, given)
    WHERE reached = left(coalesce(given, role), 1) AND (fault IS NULL OR fault = 'truncated')
), best AS (
    SELECT conv_id, n_rows + 1 AS place, state, min({'cost': cost, 'audit': audit, 'lines': lines}) AS repair
    FROM counts, insertions WHERE reached IN ('', 'a') GROUP BY ALL
    UNION ALL
    SELECT e.conv_id, e.place, i.state, min({
        'cost': i.cost + e.cost + b.repair.cost,
        'audit': i.audit || e.audit || b.repair.audit,
        'lines': i.lines || e.lines || b.repair.lines
    })
    FROM best b JOIN edits e ON e.conv_id = b.conv_id AND e.place = b.place - 1 AND e.reached = b.state
    JOIN insertions i ON i.reached = e.state
    GROUP BY ALL
)
SELECT conv_id, gaps, blank, duplicate, truncated, illegal, repair.cost::BIGINT AS cost, repair.audit AS audit,
    sha256(coalesce(array_to_string(repair.lines, chr(10)), '')) AS repaired_sha256
FROM counts JOIN best USING (conv_id) WHERE place = 1 AND state = ''
