-- uses: latest_grade, trade_name_cleanup
WITH cleaned AS (SELECT * FROM latest_grade JOIN trade_name_cleanup USING (dba)),
sizes AS (
    SELECT clean_name, count(DISTINCT camis) AS total_locations, count(DISTINCT dba) AS spellings
    FROM cleaned
    GROUP BY clean_name
)
SELECT clean_name, violation_code, count(DISTINCT camis) AS cited_locations, total_locations, spellings
FROM cleaned JOIN sizes USING (clean_name)
GROUP BY ALL
HAVING cited_locations >= 2
