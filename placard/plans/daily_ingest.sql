-- uses: paged_scan
SELECT * EXCLUDE (feed_id, scrape_date, missing_pages)
FROM paged_scan
WHERE scrape_date = (SELECT max(scrape_date) FROM source_counts)
