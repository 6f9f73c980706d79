SELECT *
FROM sched_appt
QUALIFY row_number() OVER (
    PARTITION BY pat_enc_csn_id
    ORDER BY update_dttm DESC NULLS LAST, appt_status_c DESC NULLS LAST, contact_date DESC NULLS LAST,
        referral_id DESC NULLS LAST, pat_id DESC NULLS LAST, department_id DESC NULLS LAST,
        appt_made_dttm DESC NULLS LAST
) = 1
