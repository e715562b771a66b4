-- uses: requested_pages, page_records
SELECT feed_id, scrape_date, source_count,
       count(DISTINCT page_offset) AS pages_requested,
       count(DISTINCT page_offset) FILTER (body IS NOT NULL) AS pages_landed,
       count(page) - count(reason) AS good_records,
       count(reason) AS bad_records,
       CASE WHEN source_count IS NULL THEN 'no_count'
            WHEN pages_landed < pages_requested THEN 'pages_missing'
            WHEN good_records <> source_count THEN 'count_differs'
            ELSE 'ok'
       END AS status
FROM source_runs
LEFT JOIN requested_pages USING (feed_id, scrape_date)
LEFT JOIN page_records ON page = sha256(body)
GROUP BY feed_id, scrape_date, source_count
