-- uses: latest_grade
SELECT TRY_CAST(regexp_extract(latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS latitude,
       TRY_CAST(regexp_extract(longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS longitude,
       CASE grade WHEN 'A' THEN 'green' WHEN 'B' THEN 'orange' WHEN 'C' THEN 'red' ELSE 'gray' END AS color,
       coalesce(dba, 'None') || '<br>Phone: ' || coalesce(phone, 'None') || '<br>Grade: ' || coalesce(grade, 'None')
           AS tooltip
FROM latest_grade
WHERE boro = 'Brindlemere'
  AND cuisine_description = 'Coffee House'
  AND latest_grade.latitude IS NOT NULL
  AND latest_grade.longitude IS NOT NULL
