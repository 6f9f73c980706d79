SELECT pat_id AS patient_id, pat_living_stat_c FROM patient WHERE pat_living_stat_c <> 2
