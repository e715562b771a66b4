-- uses: violations_per_year
SELECT *, CAST(row_number() OVER (ORDER BY inspection_year) AS INTEGER) AS position
FROM violations_per_year
WHERE violation_code = '04L'
