-- uses: latest_grade
WITH remapped AS (
    SELECT coalesce(mapped_cuisine, cuisine_description) AS cuisine, cuisine_description, violation_code
    FROM latest_grade LEFT JOIN cuisine_aliases USING (cuisine_description)
)
SELECT cuisine, violation_code, count(*) AS count,
       count(*) FILTER (cuisine <> cuisine_description) AS remapped_count,
       CAST(rank() OVER (PARTITION BY cuisine ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM remapped
GROUP BY cuisine, violation_code
