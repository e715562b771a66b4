-- uses: visits_with_codes
SELECT boro, CAST(year(visit_day) AS INTEGER) AS inspection_year, CASE WHEN score < 20 THEN 13 ELSE 27 END AS cutoff,
       count(*) FILTER (score IN (12, 13, 26, 27)) AS just_made,
       count(*) FILTER (score IN (14, 15, 28, 29)) AS just_missed,
       just_made / nullif(just_missed, 0) AS ratio
FROM visits_with_codes
WHERE score BETWEEN 12 AND 15 OR score BETWEEN 26 AND 29
GROUP BY boro, inspection_year, cutoff
