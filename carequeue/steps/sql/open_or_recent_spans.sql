-- uses: membership_spans
SELECT * FROM membership_spans WHERE coalesce(span_end >= TIMESTAMP '2023-07-01', true)
