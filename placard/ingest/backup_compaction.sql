-- uses: landed_records
WITH dated AS (
    SELECT feed_id, file_path,
           TRY_CAST(replace(regexp_extract(file_path, '\d+/\d+/\d+'), '/', '-') AS DATE) AS snapshot_date
    FROM landing_files
    WHERE regexp_full_match(file_path, '(active|backup)/[1-9]\d{3}/[1-9]\d?/[1-9]\d?/data_(0|[1-9]\d*)\.csv')
    QUALIFY row_number() OVER (PARTITION BY feed_id, regexp_replace(file_path, '^[a-z]+', '') ORDER BY file_path) = 1
)
SELECT snapshot_date,
       count(DISTINCT (feed_id, file_path)) AS page_count,
       count(page) - count(reason) AS row_count,
       count(reason) AS bad_records,
       count(DISTINCT typed.camis) FILTER (reason IS NULL) AS location_count,
       max(typed.inspection_date) FILTER (reason IS NULL) AS last_inspection
FROM dated LEFT JOIN landed_records USING (feed_id, file_path)
WHERE snapshot_date IS NOT NULL
GROUP BY snapshot_date
