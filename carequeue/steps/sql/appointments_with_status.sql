SELECT a.*, name AS appointment_status
FROM sched_appt a
LEFT JOIN code_name ON code_set = 'appt_status_c' AND code = appt_status_c
