-- uses: source_runs
WITH requests AS (
    SELECT feed_id, scrape_date, unnest(range(0, source_count, page_limit)) AS page_offset FROM source_runs
),
answers AS (
    SELECT DISTINCT ON (feed_id, scrape_date, page_offset) feed_id, scrape_date, page_offset, attempt, body
    FROM source_pages
    WHERE http_status = 200 AND body IS NOT NULL
    ORDER BY attempt
)
SELECT * FROM requests LEFT JOIN answers USING (feed_id, scrape_date, page_offset)
