-- Every inspection row, with its coordinates as numbers and whether they name a place.
SELECT *,
       TRY_CAST(regexp_extract(latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS north,
       TRY_CAST(regexp_extract(longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS east,
       coalesce(abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0), false) AS has_position
FROM inspections
