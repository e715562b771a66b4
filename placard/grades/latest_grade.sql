-- uses: gradable_rows
SELECT *,
       CAST(year(inspection_date) AS INTEGER) AS inspection_year,
       CAST(month(inspection_date) AS INTEGER) AS inspection_month
FROM gradable_rows
QUALIFY inspection_date = max(inspection_date) FILTER (grade IN ('A', 'B', 'C', 'P', 'Z')) OVER (PARTITION BY camis)
