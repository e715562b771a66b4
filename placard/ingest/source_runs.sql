WITH answers AS (SELECT *, json_extract(TRY_CAST(body AS JSON), '$[0].count') AS stated FROM source_counts)
SELECT feed_id, scrape_date, page_limit,
       CASE WHEN http_status = 200 AND page_limit > 0
            THEN TRY_CAST(regexp_extract(CAST(stated AS VARCHAR), '^"(\d{1,9})"$', 1) AS BIGINT)
       END AS source_count
FROM answers
