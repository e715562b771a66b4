-- uses: visits_with_codes
WITH years AS (
    SELECT CAST(year(visit_day) AS INTEGER) AS inspection_year, count(*) AS all_visits
    FROM visits_with_codes
    GROUP BY ALL
),
cited AS (
    SELECT violation_code, inspection_year, count(*) AS visits
    FROM (SELECT unnest(codes) AS violation_code, year(visit_day) AS inspection_year FROM visits_with_codes)
    GROUP BY ALL
),
rates AS (
    SELECT violation_code, inspection_year, coalesce(visits, 0) AS cited_visits, all_visits,
           cited_visits / all_visits AS rate
    FROM (SELECT *, unnest((SELECT list(DISTINCT violation_code) FROM cited)) AS violation_code FROM years)
    LEFT JOIN cited USING (violation_code, inspection_year)
)
SELECT later.*, later.rate / nullif(earlier.rate, 0) AS growth
FROM rates AS later
LEFT JOIN rates AS earlier
       ON earlier.violation_code = later.violation_code AND earlier.inspection_year = later.inspection_year - 1
