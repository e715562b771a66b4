WITH scored AS (
    SELECT DISTINCT camis, violation_code, CAST(inspection_date AS DATE) AS day,
           dense_rank() OVER (PARTITION BY camis ORDER BY day) AS day_number
    FROM inspections
    WHERE camis IS NOT NULL AND score IS NOT NULL AND day > DATE '1900-01-01'
),
starts AS (
    SELECT *, day_number - 1 IS DISTINCT FROM lag(day_number) OVER (PARTITION BY camis, violation_code ORDER BY day)
                  AS is_start
    FROM scored
    WHERE violation_code IS NOT NULL
),
streaks AS (
    SELECT *, max(day) FILTER (is_start) OVER (PARTITION BY camis, violation_code ORDER BY day) AS first_day FROM starts
)
SELECT camis, violation_code, first_day, max(day) AS last_day, count(*) AS streak_length
FROM streaks
GROUP BY ALL
HAVING count(*) >= 2
