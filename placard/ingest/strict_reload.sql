-- uses: row_count_reconcile, paged_scan
WITH feeds AS (
    SELECT feed_id,
           max(scrape_date) FILTER (status = 'ok' AND bad_records = 0) AS loaded_date,
           count(*) FILTER (status <> 'ok' OR bad_records > 0) AS failed_runs
    FROM row_count_reconcile
    GROUP BY feed_id
)
SELECT feeds.feed_id, loaded_date, count(scrape_date) AS row_count, count(DISTINCT camis) AS location_count, failed_runs
FROM feeds LEFT JOIN paged_scan ON paged_scan.feed_id = feeds.feed_id AND scrape_date = loaded_date
GROUP BY ALL
