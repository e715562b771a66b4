-- uses: location_directory
WITH usual AS (
    SELECT dba, cuisine_description AS usual_cuisine, count(*) AS usual_locations,
           CAST(sum(count(*)) OVER (PARTITION BY dba) AS BIGINT) AS chain_locations
    FROM location_directory
    GROUP BY dba, cuisine_description
)
SELECT camis, dba, cuisine_description, usual_cuisine, usual_locations, chain_locations
FROM location_directory JOIN usual USING (dba)
WHERE usual_cuisine IS NOT NULL
  AND 2 * usual_locations > chain_locations
  AND cuisine_description IS DISTINCT FROM usual_cuisine
