-- uses: snapshot_latest_grade, snapshot_order
SELECT dates.snapshot_date, violation_code, CAST(year(day) AS INTEGER) AS inspection_year,
       count(*) FILTER (graded.snapshot_date = previous_date) AS count_before,
       count(*) FILTER (graded.snapshot_date = dates.snapshot_date) AS count_after,
       count_after - count_before AS delta
FROM snapshot_order AS dates
JOIN snapshot_latest_grade AS graded ON graded.snapshot_date IN (dates.snapshot_date, previous_date)
GROUP BY dates.snapshot_date, violation_code, inspection_year
HAVING delta <> 0
