SELECT p.pat_id AS patient_id, c.entry.other_communic_num AS patient_mobile_phone
FROM patient p
LEFT JOIN (SELECT pat_id, unnest(contacts) AS entry FROM patient) c
    ON c.pat_id = p.pat_id AND c.entry.other_communic_c = 1 AND c.entry.contact_priority = 1
