-- uses: location_directory
WITH places AS (
    SELECT camis, latitude, longitude,
           nullif(translate(COLUMNS(['building', 'street', 'zipcode']),
                            'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS "\0"
    FROM location_directory
),
offers AS (
    SELECT lost.camis, level, count(*) AS donors,
           median(donor.latitude) AS latitude, median(donor.longitude) AS longitude
    FROM places AS lost JOIN places AS donor USING (zipcode), (VALUES ('address'), ('street'), ('zipcode')) AS _(level)
    WHERE lost.latitude IS NULL AND donor.latitude IS NOT NULL
      AND (level = 'zipcode' OR lost.street = donor.street AND (level = 'street' OR lost.building = donor.building))
    GROUP BY ALL
)
SELECT camis,
       CASE WHEN places.latitude IS NOT NULL THEN 'own' ELSE coalesce(level, 'none') END AS placed_by,
       coalesce(donors, 0) AS donors,
       coalesce(places.latitude, narrowest.latitude) AS latitude,
       coalesce(places.longitude, narrowest.longitude) AS longitude
FROM places LEFT JOIN (SELECT DISTINCT ON (camis) * FROM offers ORDER BY level) AS narrowest USING (camis)
