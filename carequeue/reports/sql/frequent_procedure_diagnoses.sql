WITH occurrence AS (
    SELECT DISTINCT order_proc_id, proc_id, dx_id
    FROM order_proc
    JOIN pat_enc_dx USING (pat_enc_csn_id)
    WHERE proc_id IS NOT NULL AND dx_id IS NOT NULL AND rtrim(primary_dx_yn, ' ') = 'Y'
)
SELECT proc_id AS procedure_id, dx_id, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total_occurrences
FROM occurrence
GROUP BY 1, 2
QUALIFY occurrences * 1000 >= total_occurrences
