-- uses: location_directory, location_grades
SELECT camis, cuisine_description, latitude, longitude, grade
FROM location_directory JOIN location_grades USING (camis)
WHERE latitude IS NOT NULL
