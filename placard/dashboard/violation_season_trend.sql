-- uses: violations_per_season
SELECT *, CAST(row_number() OVER (ORDER BY season) AS INTEGER) AS position
FROM violations_per_season
WHERE violation_code = '02B'
