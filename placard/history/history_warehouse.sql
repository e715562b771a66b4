-- uses: location_versions
WITH visits AS (
    SELECT camis, CAST(inspection_date AS DATE) AS visit_day, inspection_type, snapshot_date AS last_seen,
           max(score) AS score, min(grade) AS grade, count(DISTINCT violation_code) AS code_count
    FROM inspection_snapshots
    WHERE camis IS NOT NULL AND visit_day > DATE '1900-01-01'
    GROUP BY ALL
)
SELECT DISTINCT ON (camis, visit_day, inspection_type)
       camis, visit_day, inspection_type, version, dba, boro, cuisine_description, score, grade, code_count, last_seen
FROM visits JOIN location_versions USING (camis)
WHERE valid_from <= visit_day OR version = 1
ORDER BY last_seen DESC, version DESC
