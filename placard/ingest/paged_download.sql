-- uses: requested_pages
SELECT feed_id, scrape_date, page_offset, body IS NOT NULL AS landed, attempt,
       CASE WHEN landed THEN strftime(scrape_date, 'active/%Y/%-m/%-d/data_') || page_offset || '.csv' END AS file_path,
       strlen(body) AS body_bytes
FROM requested_pages
