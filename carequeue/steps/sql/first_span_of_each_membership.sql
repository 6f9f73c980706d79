-- uses: ranked_recent_spans
SELECT * EXCLUDE (rn) FROM ranked_recent_spans WHERE rn = 1
