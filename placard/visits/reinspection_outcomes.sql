-- uses: visits_with_codes
WITH programmes AS (SELECT unnest(['Cycle Inspection', 'Pre-permit (Operational)']) AS programme),
failed AS (
    SELECT * FROM visits_with_codes JOIN programmes ON inspection_type = programme || ' / Initial Inspection'
    WHERE score > 13
),
followup AS (SELECT * FROM visits_with_codes JOIN programmes ON inspection_type = programme || ' / Re-inspection')
SELECT failed.camis, failed.programme, failed.visit_day AS initial_day, failed.score AS initial_score,
       followup.visit_day AS followup_day, followup.score AS followup_score,
       CAST(followup.visit_day - failed.visit_day AS INTEGER) AS wait_days,
       CASE WHEN followup.codes IS NOT NULL THEN len(list_intersect(failed.codes, followup.codes)) END AS repeated_codes
FROM failed
ASOF LEFT JOIN followup
       ON failed.camis = followup.camis AND failed.programme = followup.programme
      AND failed.visit_day < followup.visit_day
