-- uses: location_grades
SELECT * FROM location_grades
