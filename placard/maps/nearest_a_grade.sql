-- uses: graded_places
WITH distances AS (
    SELECT poor.camis, good.camis AS nearby_camis,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(good.latitude - poor.latitude) / 2), 2)
               + cos(radians(poor.latitude)) * cos(radians(good.latitude))
                 * pow(sin(radians(good.longitude - poor.longitude) / 2), 2)
           ))) AS distance_m
    FROM graded_places AS poor JOIN graded_places AS good USING (cuisine_description)
    WHERE poor.grade IN ('B', 'C') AND good.grade = 'A'
)
SELECT camis, CAST(row_number() OVER (PARTITION BY camis ORDER BY distance_m, nearby_camis) AS INTEGER) AS position,
       nearby_camis, distance_m
FROM distances
WHERE distance_m <= 1000
QUALIFY position <= 3
