-- uses: location_grades, visits_with_codes
WITH days AS (
    SELECT camis, visit_day, max(score) AS points, bool_or(closed) AS closed FROM visits_with_codes GROUP BY ALL
)
SELECT camis, latest_day AS graded_day, grade,
       min(visit_day) AS overtaken_on, max(points) AS worst_score, bool_or(closed) AS was_closed
FROM location_grades JOIN days USING (camis)
WHERE latest_day > DATE '1900-01-01' AND visit_day > latest_day AND (points > 13 OR closed)
GROUP BY ALL
