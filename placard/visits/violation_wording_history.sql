WITH wordings AS (
    SELECT violation_code, violation_description,
           CAST(min(inspection_date) AS DATE) AS first_day, CAST(max(inspection_date) AS DATE) AS last_day,
           count(*) AS count
    FROM inspections
    WHERE camis || violation_code || violation_description IS NOT NULL AND inspection_date >= TIMESTAMP '1900-01-02'
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY violation_code ORDER BY last_day DESC, count DESC, violation_description) = 1
              AS is_current
FROM wordings
