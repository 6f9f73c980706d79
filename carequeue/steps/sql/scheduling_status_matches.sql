-- uses: referral_code_names, handled_statuses
SELECT
    referral_id,
    scheduling_status,
    rtrim(scheduling_status, ' ') IN (SELECT status FROM handled_statuses) AS excluded,
    upper(rtrim(scheduling_status, ' ')) IN (SELECT upper(status) FROM handled_statuses) AS excluded_ignoring_case
FROM referral_code_names
