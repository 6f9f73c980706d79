-- uses: referral_worklist
SELECT
    referral_id,
    order_id,
    count(*) AS row_count,
    count(DISTINCT [patient_mobile_phone]) AS phones,
    count(DISTINCT [patient_primary_race]) AS races,
    count(DISTINCT [ordering_provider_specialty]) AS specialties,
    count(DISTINCT (dx_code, dx_description)) AS diagnoses,
    count(DISTINCT (appointment_id, appointment_status)) AS appointments,
    count(DISTINCT struct_pack(*COLUMNS('^insurance_1_'))) AS insurances
FROM referral_worklist
GROUP BY 1, 2
HAVING count(*) > 1
