-- The rows of visits that can carry a grade, with the date cut to its day.
SELECT * REPLACE (CAST(inspection_date AS DATE) AS inspection_date)
FROM inspections
WHERE camis IS NOT NULL
  AND inspection_date IS NOT NULL
  AND regexp_full_match(
      inspection_type,
      '(Cycle Inspection|Pre-permit \(Operational\)) / (Initial Inspection|Re-inspection|Reopening Inspection)')
  AND (score <= 13 OR NOT ends_with(inspection_type, 'Initial Inspection'))
