-- The latest-grade rows of each snapshot taken alone.
SELECT *, CAST(inspection_date AS DATE) AS day
FROM inspection_snapshots
WHERE camis IS NOT NULL
  AND regexp_full_match(
      inspection_type,
      '(Cycle Inspection|Pre-permit \(Operational\)) / (Initial Inspection|Re-inspection|Reopening Inspection)')
  AND (score <= 13 OR NOT ends_with(inspection_type, 'Initial Inspection'))
QUALIFY day = max(day) FILTER (grade IN ('A', 'B', 'C', 'P', 'Z')) OVER (PARTITION BY snapshot_date, camis)
