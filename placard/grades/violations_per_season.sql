-- uses: latest_grade, seasons
SELECT violation_code, season, count(*) AS count
FROM latest_grade JOIN seasons ON month = inspection_month
GROUP BY ALL
