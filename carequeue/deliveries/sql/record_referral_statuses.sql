SELECT referral_id, DATE '2024-06-30' AS valid_from, NULL::DATE AS valid_to, rfl_status_c, sched_status_c FROM referral
