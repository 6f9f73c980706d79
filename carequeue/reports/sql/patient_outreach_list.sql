-- uses: unscheduled_orders
WITH
    waiting AS (
        SELECT patient_id, count(DISTINCT referral_id) AS referrals, count(DISTINCT order_id) AS order_count,
            max(order_age) AS max_age
        FROM unscheduled_orders
        GROUP BY ALL
    ),
    mobile AS (
        SELECT pat_id, min(entry.other_communic_num) AS number
        FROM (SELECT pat_id, unnest(contacts) AS entry FROM patient)
        WHERE entry.other_communic_c = 1 AND entry.contact_priority = 1 AND trim(entry.other_communic_num, ' ') <> ''
        GROUP BY ALL
    ),
    reachable AS (
        SELECT
            pat_id,
            language_c,
            if(rtrim(send_sms_yn, ' ') = 'Y', number, NULL) AS by_sms,
            if(rtrim(notif_pat_email_yn, ' ') = 'Y' AND trim(email_address, ' ') <> '', email_address, NULL)
                AS by_email,
            CASE
                WHEN number IS NOT NULL THEN number
                WHEN trim(home_phone, ' ') <> '' THEN home_phone
                WHEN trim(work_phone, ' ') <> '' THEN work_phone
            END AS by_call
        FROM patient
        LEFT JOIN mobile USING (pat_id)
    )
SELECT
    waiting.*,
    (SELECT name FROM code_name WHERE code_set = 'language_c' AND code = language_c) AS language,
    CASE
        WHEN by_sms IS NOT NULL THEN 'sms'
        WHEN by_email IS NOT NULL THEN 'email'
        WHEN by_call IS NOT NULL THEN 'call'
        ELSE 'none'
    END AS channel,
    coalesce(by_sms, by_email, by_call) AS contact
FROM waiting
JOIN reachable ON pat_id = patient_id
