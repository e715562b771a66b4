-- uses: visits_with_codes
WITH cited AS (SELECT camis, visit_day, inspection_type, unnest(codes) AS violation_code FROM visits_with_codes)
SELECT DISTINCT camis, violation_code, earlier.visit_day AS initial_day, later.visit_day AS followup_day,
       CAST(later.visit_day - earlier.visit_day AS INTEGER) AS gap_days
FROM cited AS earlier JOIN cited AS later USING (camis, violation_code)
WHERE ends_with(earlier.inspection_type, ' / Initial Inspection')
  AND ends_with(later.inspection_type, ' / Re-inspection')
  AND gap_days BETWEEN 1 AND 90
