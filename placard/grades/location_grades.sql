-- uses: latest_grade
SELECT camis,
       inspection_date AS latest_day,
       min(grade) FILTER (grade IN ('A', 'B', 'C', 'P', 'Z')) AS grade,
       max(score) AS score,
       count(*) AS row_count
FROM latest_grade
GROUP BY ALL
