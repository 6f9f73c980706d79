-- uses: current_versions
SELECT * FROM current_versions
