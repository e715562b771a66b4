-- uses: snapshot_latest_grade, snapshot_order
WITH results AS (
    SELECT snapshot_date, camis, day AS latest_day,
           min(grade) FILTER (grade IN ('A', 'B', 'C', 'P', 'Z')) AS grade,
           max(score) AS score, count(DISTINCT violation_code) AS code_count
    FROM snapshot_latest_grade
    GROUP BY ALL
),
ages AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date DESC) AS age FROM snapshot_order),
unbroken AS (
    SELECT *
    FROM results JOIN ages USING (snapshot_date)
    QUALIFY age = row_number() OVER (PARTITION BY camis, latest_day, grade, score, code_count ORDER BY age)
)
SELECT camis, latest_day, grade, score, code_count, min(snapshot_date) AS updated_on
FROM unbroken
GROUP BY ALL
