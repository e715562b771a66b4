-- uses: latest_grade, seasons
SELECT CAST(grouping(boro, cuisine_description, season, violation_code) AS INTEGER) AS rolled_up,
       boro, cuisine_description, season, violation_code,
       count(*) AS count,
       count(DISTINCT camis) AS location_count
FROM latest_grade JOIN seasons ON month = inspection_month
GROUP BY CUBE (boro, cuisine_description, season, violation_code)
HAVING count(*) > 0
