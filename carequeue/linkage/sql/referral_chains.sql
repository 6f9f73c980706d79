-- uses: linked_pairs
WITH RECURSIVE
    parents AS (
        SELECT child.referral_id, min(parent.referral_id) AS parent_id
        FROM referral child
        LEFT JOIN linked_pairs l ON l.referral_id = child.referral_id
        LEFT JOIN order_proc o ON o.order_proc_id = l.order_id
        LEFT JOIN pat_enc e ON e.pat_enc_csn_id = o.pat_enc_csn_id
        LEFT JOIN referral parent ON parent.referral_id = e.referral_id AND parent.entry_date < child.entry_date
        GROUP BY ALL
    ),
    chains AS (
        SELECT *, referral_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
        UNION ALL
        SELECT p.*, c.root_id, c.depth + 1 FROM parents p JOIN chains c ON c.referral_id = p.parent_id
    )
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size FROM chains
