-- uses: location_directory, visits_with_codes
WITH waits AS (
    SELECT camis, boro, max(visit_day) FILTER (visit_day <= DATE '2024-10-01') AS last_visit
    FROM location_directory LEFT JOIN (SELECT camis, visit_day FROM visits_with_codes) USING (camis)
    GROUP BY camis, boro
)
SELECT *, CAST(DATE '2024-10-01' - last_visit AS INTEGER) AS days_waiting,
       row_number() OVER (PARTITION BY boro ORDER BY last_visit NULLS FIRST, camis) AS queue_position
FROM waits
WHERE last_visit IS NULL OR days_waiting > 365
