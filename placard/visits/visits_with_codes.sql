SELECT camis, CAST(inspection_date AS DATE) AS visit_day, inspection_type,
       min(dba) AS dba, min(boro) AS boro, min(cuisine_description) AS cuisine_description,
       max(score) AS score, min(grade) AS grade,
       count(DISTINCT violation_code) AS code_count,
       count(DISTINCT violation_code) FILTER (critical_flag = 'Critical') AS critical_count,
       count(*) FILTER (action = 'Closed') > 0 AS closed,
       list_sort(list_distinct(list(violation_code))) AS codes
FROM inspections
WHERE camis IS NOT NULL AND visit_day > DATE '1900-01-01'
GROUP BY ALL
