-- uses: snapshot_order
SELECT snapshot_date, CASE WHEN is_newest THEN 'active' ELSE 'backup' END AS zone,
       count(*) AS row_count, count(DISTINCT camis) AS location_count,
       min(inspection_date) AS first_inspection, max(inspection_date) AS last_inspection
FROM inspection_snapshots JOIN snapshot_order USING (snapshot_date)
GROUP BY ALL
