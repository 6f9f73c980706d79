SELECT r.referral_id, l.cvg_id AS coverage_id, race.entry.patient_race_c
FROM referral r
LEFT JOIN referral_link l ON l.referral_id = r.referral_id AND l.kind = 'coverage' AND l.line = 1
LEFT JOIN (SELECT pat_id, unnest(races) AS entry FROM patient) race ON race.pat_id = r.pat_id AND race.entry.line = 1
