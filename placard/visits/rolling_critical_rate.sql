-- uses: visits_with_codes
SELECT DISTINCT dba, visit_day,
       count(*) OVER last_90_days AS visits,
       count(*) FILTER (critical_count > 0) OVER last_90_days AS critical_visits,
       critical_visits / visits AS critical_rate
FROM visits_with_codes
WHERE dba IN (SELECT dba FROM visits_with_codes GROUP BY dba HAVING count(DISTINCT camis) >= 2)
WINDOW last_90_days AS (PARTITION BY dba ORDER BY visit_day RANGE INTERVAL 89 DAYS PRECEDING)
