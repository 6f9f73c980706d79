-- uses: unscheduled_orders, patient_identity_clusters
SELECT referral_id, order_id, patient_id, person_id, record_count, any_deceased
FROM unscheduled_orders
JOIN patient_identity_clusters ON pat_id = patient_id
WHERE record_count > 1
