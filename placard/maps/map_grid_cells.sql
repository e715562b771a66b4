-- uses: graded_places
SELECT cells_per_degree,
       CAST(floor(places.latitude * cells_per_degree) AS INTEGER) AS cell_y,
       CAST(floor(places.longitude * cells_per_degree) AS INTEGER) AS cell_x,
       count(*) AS locations,
       count(*) FILTER (grade = 'A') AS green,
       count(*) FILTER (grade = 'B') AS orange,
       count(*) FILTER (grade = 'C') AS red,
       count(*) FILTER (grade IN ('P', 'Z')) AS gray,
       avg(places.latitude) AS latitude,
       avg(places.longitude) AS longitude
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM graded_places) AS places
GROUP BY ALL
