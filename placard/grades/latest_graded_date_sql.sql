-- uses: graded_days
SELECT camis, max(day) AS latest_day, count(*) AS graded_days
FROM graded_days
GROUP BY camis
