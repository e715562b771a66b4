-- uses: location_directory, location_grades, inspection_visits
WITH findings AS (
    SELECT camis, CAST(inspection_date AS DATE) AS visit_day, inspection_type, violation_code,
           min(violation_description) AS description, count(*) FILTER (critical_flag = 'Critical') > 0 AS critical
    FROM inspections
    WHERE violation_code IS NOT NULL
    GROUP BY ALL
),
listed AS (
    SELECT *, coalesce((
        SELECT list(struct_pack(violation_code, description, critical) ORDER BY violation_code)
        FROM findings
        WHERE findings.camis = visit.camis AND findings.visit_day = visit.visit_day
          AND findings.inspection_type IS NOT DISTINCT FROM visit.inspection_type
    ), []) AS violations
    FROM inspection_visits AS visit
),
histories AS (
    SELECT camis, list(struct_pack(visit_day, inspection_type, score, grade, closed, violations)
                       ORDER BY visit_day DESC, inspection_type NULLS LAST) AS visits
    FROM listed
    GROUP BY camis
)
SELECT camis, dba, boro, phone, cuisine_description, latitude, longitude, grade, coalesce(visits, []) AS visits
FROM location_directory LEFT JOIN location_grades USING (camis) LEFT JOIN histories USING (camis)
