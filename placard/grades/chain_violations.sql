-- uses: latest_grade
SELECT dba, violation_code,
       count(DISTINCT camis) AS DistinctCount,
       (SELECT count(DISTINCT camis) FROM latest_grade AS branches WHERE branches.dba = cited.dba) AS TotalLocations
FROM latest_grade AS cited
WHERE dba IS NOT NULL
GROUP BY dba, violation_code
HAVING count(DISTINCT camis) >= 2
