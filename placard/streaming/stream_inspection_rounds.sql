WITH gaps AS (
    SELECT camis, score, CAST(inspection_date AS DATE) AS day,
           day - lag(day) OVER (PARTITION BY camis ORDER BY day) AS gap
    FROM inspections
    WHERE camis IS NOT NULL AND day > DATE '1900-01-01'
),
grouped AS (
    SELECT *, max(day) FILTER (gap IS NULL OR gap > 90) OVER (PARTITION BY camis ORDER BY day) AS first_day FROM gaps
)
SELECT camis, first_day, max(day) AS last_day, count(*) AS row_count, max(score) AS worst_score
FROM grouped
GROUP BY ALL
