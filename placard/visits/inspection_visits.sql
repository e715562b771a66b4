-- uses: visits_with_codes
SELECT * EXCLUDE (codes) FROM visits_with_codes
