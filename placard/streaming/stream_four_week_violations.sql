WITH cited AS (
    SELECT CAST(inspection_date AS DATE) - CAST(unnest(range(28)) AS INTEGER) AS period_start,
           boro, violation_code, critical_flag
    FROM inspections
    WHERE violation_code IS NOT NULL AND inspection_date >= TIMESTAMP '1900-01-02'
)
SELECT period_start, boro, violation_code, count(*) AS count,
       count(*) FILTER (critical_flag = 'Critical') AS critical_count
FROM cited
WHERE dayname(period_start) = 'Monday'
GROUP BY ALL
