-- uses: referrals_with_bookings
WITH
    race AS (
        SELECT pat_id, min(entry.patient_race_c) AS code
        FROM (SELECT pat_id, unnest(races) AS entry FROM patient)
        WHERE entry.line = 1
        GROUP BY ALL
    ),
    traits (pat_id, dimension, code_set, code) AS (
        SELECT pat_id, 'language', 'language_c', language_c FROM patient
        UNION ALL SELECT pat_id, 'ethnicity', 'ethnic_group_c', ethnic_group_c FROM patient
        UNION ALL SELECT pat_id, 'gender', 'sex_c', sex_c FROM patient
        UNION ALL SELECT pat_id, 'state', 'state_c', state_c FROM patient
        UNION ALL SELECT pat_id, 'race', 'patient_race_c', code FROM patient LEFT JOIN race USING (pat_id)
    ),
    known AS (SELECT * FROM referrals_with_bookings SEMI JOIN patient USING (pat_id))
SELECT
    dimension,
    name AS group_name,
    count(*) AS referrals,
    count(DISTINCT pat_id) AS patients,
    count(*) FILTER (has_dated) AS with_appointment,
    with_appointment / referrals AS booking_rate,
    booking_rate / (SELECT nullif(avg(has_dated::INT), 0) FROM known) AS rate_ratio
FROM known
JOIN traits USING (pat_id)
LEFT JOIN code_name USING (code_set, code)
GROUP BY 1, 2
