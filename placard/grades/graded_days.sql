-- uses: gradable_rows
SELECT camis, inspection_date AS day, min(grade) AS grade, min(boro) AS boro
FROM gradable_rows
WHERE grade IN ('A', 'B', 'C', 'P', 'Z')
GROUP BY ALL
