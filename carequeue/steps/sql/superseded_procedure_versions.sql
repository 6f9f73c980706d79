-- uses: ranked_procedure_versions
SELECT * FROM ranked_procedure_versions WHERE rn > 1
