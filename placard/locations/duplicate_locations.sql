-- uses: location_directory, trade_name_cleanup
WITH tenants AS (
    SELECT camis, clean_name, [
        translate(part, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FOR part IN [building, street, zipcode]
    ] AS address
    FROM location_directory JOIN trade_name_cleanup USING (dba)
    WHERE building || street || zipcode || clean_name IS NOT NULL
),
neighbours AS (
    SELECT a.camis AS camis_a, b.camis AS camis_b, a.clean_name AS name_a, b.clean_name AS name_b,
           array_to_string(list_distinct(regexp_extract_all(name_a || name_b, '[^\x00-\x7f]')), '') AS wide
    FROM tenants AS a JOIN tenants AS b ON a.address = b.address AND a.camis < b.camis
)
-- DuckDB counts edits in bytes. Clean names hold no lower case, so that can stand in for wider characters.
SELECT camis_a, camis_b, name_a, name_b,
       CAST(levenshtein(
           translate(name_a, coalesce(wide, ''), 'abcdefghijklmnopqrstuvwxyz'),
           translate(name_b, coalesce(wide, ''), 'abcdefghijklmnopqrstuvwxyz')
       ) AS INTEGER) AS name_distance
FROM neighbours
WHERE name_distance <= 2
