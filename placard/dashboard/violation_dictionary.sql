-- uses: latest_grade
SELECT DISTINCT violation_code, violation_description FROM latest_grade WHERE violation_code IS NOT NULL
