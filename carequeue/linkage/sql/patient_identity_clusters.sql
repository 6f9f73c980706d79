WITH RECURSIVE
    people AS (
        SELECT
            pat_id,
            regexp_replace(ssn, '[^0-9]', '', 'g') AS digits,
            birth_date::DATE AS born,
            nullif(lower(trim(email_address, ' ')), '') AS email,
            nullif(lower(trim(pat_first_name, ' ')), '') AS first_name,
            nullif(lower(trim(pat_last_name, ' ')), '') AS last_name
        FROM patient
    ),
    links (here, there) AS (
        SELECT a.pat_id, b.pat_id FROM people a JOIN people b USING (digits)
        WHERE length(digits) = 9 AND replace(digits, digits[1], '') <> ''
        UNION SELECT a.pat_id, b.pat_id FROM people a JOIN people b USING (born, email)
        UNION SELECT a.pat_id, b.pat_id FROM people a JOIN people b USING (born, first_name, last_name)
    ),
    reach (pat_id, other_id) AS (
        SELECT pat_id, pat_id FROM patient
        UNION
        SELECT pat_id, there FROM reach JOIN links ON here = other_id
    )
SELECT reach.pat_id, min(other_id) AS person_id, count(*) AS record_count,
    count(*) FILTER (other.pat_living_stat_c = 2) > 0 AS any_deceased
FROM reach
JOIN patient other ON other.pat_id = other_id
GROUP BY 1
