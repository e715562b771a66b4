-- uses: positioned_rows
WITH checked AS (
    SELECT camis, concat_ws(
        ',',
        CASE WHEN camis IS NULL THEN 'no_camis' END,
        CASE WHEN inspection_date IS NULL OR inspection_date < TIMESTAMP '1900-01-02' THEN 'no_date' END,
        CASE WHEN score < 0 THEN 'negative_score' END,
        CASE WHEN grade NOT IN ('A', 'B', 'C', 'N', 'P', 'Z') THEN 'unknown_grade' END,
        CASE WHEN grade = 'A' AND score > 13 THEN 'grade_a_over_13' END,
        CASE WHEN violation_code IS NOT NULL AND violation_description IS NULL THEN 'no_description' END,
        CASE WHEN NOT has_position THEN 'no_position' END
    ) AS listed
    FROM positioned_rows
)
SELECT coalesce(nullif(listed, ''), 'none') AS faults, count(*) AS row_count, count(DISTINCT camis) AS location_count
FROM checked
GROUP BY ALL
