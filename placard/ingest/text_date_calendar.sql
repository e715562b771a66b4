-- uses: landed_records, seasons
SELECT CASE WHEN date_text IS NULL THEN 'missing' WHEN typed.inspection_date IS NULL THEN 'junk' ELSE 'ok' END
           AS date_status,
       CAST(year(typed.inspection_date) AS INTEGER) AS inspection_year,
       CAST(month AS INTEGER) AS inspection_month,
       season,
       count(*) AS record_count
FROM landed_records LEFT JOIN seasons ON month = month(typed.inspection_date)
WHERE field_count = 27
GROUP BY ALL
