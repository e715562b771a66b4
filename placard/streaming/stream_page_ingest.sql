-- uses: landed_records
SELECT feed_id, file_path,
       count(page) - count(reason) AS good_records,
       count(reason) AS bad_records,
       count(DISTINCT typed.camis) FILTER (reason IS NULL) AS location_count,
       max(typed.inspection_date) FILTER (reason IS NULL) AS last_inspection
FROM landing_files LEFT JOIN landed_records USING (feed_id, file_path)
GROUP BY ALL
