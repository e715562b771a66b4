-- uses: requested_pages, page_records
WITH pages AS (
    SELECT *, count(*) FILTER (body IS NULL) OVER (PARTITION BY feed_id, scrape_date) AS missing_pages
    FROM requested_pages
)
SELECT feed_id, scrape_date, missing_pages, unnest(typed)
FROM pages JOIN page_records ON page = sha256(body)
WHERE reason IS NULL
