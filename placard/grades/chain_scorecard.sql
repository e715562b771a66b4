-- uses: latest_grade
WITH branches AS (
    SELECT dba, camis, max(score) AS score,
           bool_or(grade = 'A') AS has_a,
           bool_or(critical_flag = 'Critical') AS has_critical
    FROM latest_grade
    WHERE dba IS NOT NULL
    GROUP BY ALL
)
SELECT dba, count(*) AS locations,
       count(*) FILTER (has_a) / count(*) AS a_share,
       count(*) FILTER (has_critical) / count(*) AS critical_share,
       avg(score) AS mean_score,
       median(CAST(score AS DOUBLE)) AS median_score,
       first(camis ORDER BY score DESC, camis) FILTER (score IS NOT NULL) AS worst_camis
FROM branches
GROUP BY dba
HAVING count(*) >= 2
