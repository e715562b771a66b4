-- uses: positioned_rows
SELECT camis,
       any_value(dba ORDER BY inspection_date DESC NULLS LAST, dba) AS dba,
       any_value(boro ORDER BY inspection_date DESC NULLS LAST, boro) AS boro,
       any_value(building ORDER BY inspection_date DESC NULLS LAST, building) AS building,
       any_value(street ORDER BY inspection_date DESC NULLS LAST, street) AS street,
       any_value(zipcode ORDER BY inspection_date DESC NULLS LAST, zipcode) AS zipcode,
       any_value(phone ORDER BY inspection_date DESC NULLS LAST, phone) AS phone,
       any_value(cuisine_description ORDER BY inspection_date DESC NULLS LAST, cuisine_description)
           AS cuisine_description,
       first(north ORDER BY inspection_date DESC NULLS LAST, north, east) FILTER (has_position) AS latitude,
       first(east ORDER BY inspection_date DESC NULLS LAST, north, east) FILTER (has_position) AS longitude,
       CAST(max(inspection_date) FILTER (inspection_date >= TIMESTAMP '1900-01-02') AS DATE) AS last_visit
FROM positioned_rows
WHERE camis IS NOT NULL
GROUP BY camis
